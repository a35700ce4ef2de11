WITH r AS (SELECT DISTINCT id, lower(regexp_replace(seller, '^\s+|\s+$', '', 'g')) AS seller_key,
                  date_trunc('month', try_strptime(retrieved, '%Y-%m-%d %H:%M:%S'))::DATE AS month,
                  coalesce(lower(label_product) IN ('a real animal', 'an animal body part'), false) AS animal
           FROM listings),
m AS (SELECT seller_key, month, count(*)::BIGINT AS n_records, count(*) FILTER (WHERE animal) / count(*) AS animal_share
      FROM r WHERE seller_key IS NOT NULL AND seller_key <> '' AND month IS NOT NULL GROUP BY seller_key, month)
SELECT a.seller_key, a.month, a.n_records, a.animal_share, b.n_records AS prev_records, b.animal_share AS prev_share,
       a.animal_share - b.animal_share AS share_change
FROM m a JOIN m b ON a.seller_key = b.seller_key AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
WHERE a.n_records >= 5 AND b.n_records >= 5 AND abs(a.animal_share - b.animal_share) >= 0.5
