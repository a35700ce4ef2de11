WITH d AS (SELECT DISTINCT id, domain, lower(label_product) AS lab FROM listings)
SELECT domain, count(DISTINCT id)::BIGINT AS n_total,
       count(DISTINCT CASE WHEN lab = 'a real animal' THEN id END)::BIGINT AS n_real_animal,
       count(DISTINCT CASE WHEN lab = 'an animal body part' THEN id END)::BIGINT AS n_body_part,
       count(DISTINCT CASE WHEN lab = 'a toy' THEN id END)::BIGINT AS n_toy,
       count(DISTINCT CASE WHEN lab = 'a picture or print' THEN id END)::BIGINT AS n_picture,
       count(DISTINCT CASE WHEN lab = 'not an animal product' THEN id END)::BIGINT AS n_not_animal,
       count(DISTINCT CASE WHEN lab IS NULL OR lab NOT IN ('a real animal', 'an animal body part', 'a toy', 'a picture or print', 'not an animal product') THEN id END)::BIGINT AS n_unlabelled
FROM d GROUP BY domain
