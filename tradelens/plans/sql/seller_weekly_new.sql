WITH k AS (SELECT lower(regexp_replace(seller, '^\s+|\s+$', '', 'g')) AS seller_key,
                  try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts FROM listings WHERE seller IS NOT NULL),
f AS (SELECT seller_key, min(ts) AS first FROM k WHERE seller_key <> '' AND ts IS NOT NULL GROUP BY seller_key)
SELECT date_trunc('week', first)::DATE AS week_start, count(*)::BIGINT AS n_new_sellers FROM f GROUP BY 1
