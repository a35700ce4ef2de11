WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, id DESC) AS r
                            FROM listings) WHERE r = 1),
parts AS (SELECT DISTINCT url, seller, domain, upper(trim(p)) AS destination
          FROM cur, unnest(string_split(ships_to, ',')) AS t(p) WHERE ships_to IS NOT NULL)
SELECT destination, count(DISTINCT url)::BIGINT AS n_adverts, count(DISTINCT seller)::BIGINT AS n_sellers,
       count(DISTINCT domain)::BIGINT AS n_domains
FROM parts WHERE destination <> '' GROUP BY destination
