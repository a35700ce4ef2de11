WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, id DESC) AS r
                            FROM listings) WHERE r = 1),
m AS (SELECT category, median(price_usd) AS median_price FROM cur
      WHERE price_usd > 0 AND NOT isnan(price_usd) GROUP BY category HAVING count(*) >= 5)
SELECT cur.url, cur.category, cur.price_usd, m.median_price, cur.price_usd / m.median_price AS ratio
FROM cur JOIN m ON cur.category IS NOT DISTINCT FROM m.category
WHERE cur.price_usd IS NOT NULL AND NOT isnan(cur.price_usd)
  AND (cur.price_usd <= 0 OR cur.price_usd >= m.median_price * 100 OR cur.price_usd <= m.median_price / 100)
