-- Each in-window conversion credited to its user's latest in-window impression 0 to 7 days before it.
WITH imp AS (
    SELECT DISTINCT * FROM impressions
    WHERE impression_ts BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 00:00:00+00'
      AND user_id IS NOT NULL
), conv AS (
    SELECT DISTINCT * FROM conversions
    WHERE conversion_ts BETWEEN TIMESTAMPTZ '2025-07-01 00:00:00+00' AND TIMESTAMPTZ '2025-09-30 00:00:00+00'
      AND user_id IS NOT NULL
), ranked AS (
    SELECT c.conversion_id, c.user_id, c.conversion_ts, i.impression_id, i.channel, i.audience_type, i.country,
           i.impression_ts,
           ROW_NUMBER() OVER (PARTITION BY c.conversion_id ORDER BY i.impression_ts DESC, i.impression_id DESC) AS rn
    FROM conv c JOIN imp i ON i.user_id = c.user_id
     AND i.impression_ts BETWEEN c.conversion_ts - INTERVAL 7 DAY AND c.conversion_ts
)
SELECT conversion_id, user_id, conversion_ts, impression_id, channel, audience_type, country,
       CAST(floor(epoch_us(conversion_ts) / 1000000.0 - epoch_us(impression_ts) / 1000000.0) AS BIGINT) AS gap_seconds
FROM ranked WHERE rn = 1
