WITH d AS (SELECT DISTINCT ON (id) id, url, price_usd, try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts FROM listings),
p AS (SELECT url, lag(id) OVER w AS from_id, id AS to_id, lag(ts) OVER w AS from_time, ts AS to_time,
             lag(price_usd) OVER w AS old_price, price_usd AS new_price
      FROM d WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY url ORDER BY ts, id))
SELECT *, new_price - old_price AS change FROM p WHERE from_id IS NOT NULL
