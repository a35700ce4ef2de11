WITH a AS (SELECT domain, count(*) AS n_rows FROM listings GROUP BY domain),
d AS (SELECT domain, count(*) AS n_distinct, count(DISTINCT url) AS n_urls FROM (SELECT DISTINCT * FROM listings) GROUP BY domain)
SELECT a.domain, a.n_rows::BIGINT AS n_rows, (a.n_rows - d.n_distinct)::BIGINT AS n_exact_repeats,
       d.n_urls::BIGINT AS n_urls, (d.n_distinct - d.n_urls)::BIGINT AS n_recrawls
FROM a JOIN d USING (domain)
