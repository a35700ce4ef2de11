WITH r AS (SELECT DISTINCT id, lower(regexp_replace(seller, '^\s+|\s+$', '', 'g')) AS seller_key, url, domain,
                  try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts,
                  coalesce(lower(label_product) IN ('a real animal', 'an animal body part'), false) AS animal
           FROM listings)
SELECT seller_key, count(*)::BIGINT AS n_records, count(DISTINCT url)::BIGINT AS n_urls,
       count(DISTINCT domain)::BIGINT AS n_domains, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) FILTER (WHERE animal) / count(*) AS animal_share
FROM r WHERE seller_key IS NOT NULL AND seller_key <> '' GROUP BY seller_key
