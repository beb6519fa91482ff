-- Reach, spend and impressions per segment and UTC month over in-window impressions.
WITH imp AS (
    SELECT DISTINCT * FROM impressions
    WHERE impression_ts BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 00:00:00+00'
)
SELECT channel, audience_type, country,
       CAST(date_trunc('month', timezone('UTC', impression_ts)) AS DATE) AS month,
       COUNT(DISTINCT user_id) AS reached_users,
       SUM(spend_eur) AS total_spend_eur,
       COUNT(DISTINCT impression_id) AS total_impressions
FROM imp
GROUP BY 1, 2, 3, 4
