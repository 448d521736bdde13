WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM e),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS k FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, date_diff('microsecond', min(ts), max(ts)) / 1e6 AS duration_seconds,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS purchase_value
FROM s GROUP BY user_id, k
