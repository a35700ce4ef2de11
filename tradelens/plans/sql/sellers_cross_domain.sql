WITH k AS (SELECT lower(regexp_replace(seller, '^\s+|\s+$', '', 'g')) AS seller_key, domain,
                  try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts FROM listings WHERE seller IS NOT NULL)
SELECT seller_key, count(DISTINCT domain)::BIGINT AS n_domains, list_sort(list_distinct(list(domain))) AS domains,
       count(*)::BIGINT AS n_rows, min(ts) AS first_seen
FROM k WHERE seller_key <> '' GROUP BY seller_key HAVING count(DISTINCT domain) >= 2
