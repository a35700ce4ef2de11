SELECT label, label_product, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN NOT isnan(score_product) THEN score_product END) AS mean_score_product,
       coalesce((lower(label_product) IN ('a real animal', 'an animal body part') AND label = 'animal product')
             OR (lower(label_product) IN ('a toy', 'a picture or print', 'not an animal product') AND label = 'not animal product'), false) AS consistent
FROM (SELECT DISTINCT * FROM listings) GROUP BY label, label_product
