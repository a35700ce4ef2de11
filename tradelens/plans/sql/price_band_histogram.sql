WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, id DESC) AS r
                            FROM listings) WHERE r = 1),
b AS (SELECT category, price_usd,
             CASE WHEN price_usd > 0 AND isfinite(price_usd) THEN floor(log10(price_usd))::INTEGER END AS band FROM cur)
SELECT category, band, count(*)::BIGINT AS n_adverts,
       min(CASE WHEN band IS NOT NULL THEN price_usd END) AS min_price,
       max(CASE WHEN band IS NOT NULL THEN price_usd END) AS max_price,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM b GROUP BY category, band
