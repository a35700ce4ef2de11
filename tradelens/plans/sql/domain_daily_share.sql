WITH d AS (SELECT DISTINCT * FROM listings),
c AS (SELECT CAST(try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, domain, count(*) AS n_rows
      FROM d WHERE try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY ALL)
SELECT c.day, c.domain, c.n_rows::BIGINT AS n_rows,
       c.n_rows / sum(c.n_rows) OVER (PARTITION BY c.day) AS share,
       (rank() OVER (PARTITION BY c.day ORDER BY c.n_rows DESC))::INTEGER AS rank,
       (c.n_rows - p.n_rows)::BIGINT AS change
FROM c LEFT JOIN c AS p ON p.domain = c.domain AND p.day = c.day - 1
