WITH d AS (SELECT DISTINCT ON (id) id, domain, try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts FROM listings),
m AS (SELECT *, max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT id, ts AS retrieved_ts, domain, (epoch(prior_max) - epoch(ts))::BIGINT AS lag_seconds
FROM m WHERE ts IS NOT NULL AND epoch(prior_max) - epoch(ts) > 3600
