-- Any-touch totals with each impression's spend and each paired conversion's revenue counted once.
WITH imp AS (
    SELECT DISTINCT * FROM impressions
    WHERE impression_ts BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 00:00:00+00'
), conv AS (
    SELECT DISTINCT * FROM conversions WHERE user_id IS NOT NULL
), paired AS (
    SELECT DISTINCT c.conversion_id, c.revenue_eur
    FROM imp i JOIN conv c ON c.user_id = i.user_id
     AND c.conversion_ts BETWEEN i.impression_ts AND i.impression_ts + INTERVAL 7 DAY
)
SELECT (SELECT SUM(spend_eur) FROM imp) AS total_spend,
       (SELECT COUNT(*) FROM paired) AS reported_conversions,
       (SELECT SUM(revenue_eur) FROM paired) AS reported_revenue
