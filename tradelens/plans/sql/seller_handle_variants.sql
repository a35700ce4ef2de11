WITH k AS (SELECT seller, lower(regexp_replace(seller, '^\s+|\s+$', '', 'g')) AS seller_key FROM listings WHERE seller IS NOT NULL)
SELECT seller_key, list_sort(list_distinct(list(seller))) AS variants, count(*)::BIGINT AS n_rows
FROM k WHERE seller_key <> '' GROUP BY seller_key HAVING count(DISTINCT seller) >= 2
