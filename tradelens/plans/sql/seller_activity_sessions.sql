WITH d AS (SELECT DISTINCT ON (id) id, seller, url, try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts FROM listings),
v AS (SELECT * FROM d WHERE seller IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY seller ORDER BY ts) IS NULL
                      OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY seller ORDER BY ts)) > 86400 THEN 1 ELSE 0 END AS new_session
      FROM v),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY seller ORDER BY ts, new_session DESC ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT seller, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_rows, count(DISTINCT url)::BIGINT AS n_urls
FROM s GROUP BY seller, session_no
