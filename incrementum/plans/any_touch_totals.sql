-- Every in-window impression paired with each conversion of its user in the next 7 days; pair sums.
WITH imp AS (
    SELECT DISTINCT * FROM impressions
    WHERE impression_ts BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 00:00:00+00'
), conv AS (
    SELECT DISTINCT * FROM conversions WHERE user_id IS NOT NULL
)
SELECT SUM(i.spend_eur) AS total_spend,
       COUNT(DISTINCT c.conversion_id) AS reported_conversions,
       SUM(c.revenue_eur) AS reported_revenue
FROM imp i
LEFT JOIN conv c ON c.user_id = i.user_id
 AND c.conversion_ts BETWEEN i.impression_ts AND i.impression_ts + INTERVAL 7 DAY
