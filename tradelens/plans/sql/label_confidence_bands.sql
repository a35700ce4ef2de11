WITH r AS (SELECT DISTINCT * FROM listings),
b AS (SELECT lower(label_product) AS label_product,
             CASE WHEN score_product IS NULL OR isnan(score_product) THEN NULL
                  ELSE least(floor(score_product * 10), 9) / 10.0 END AS score_band
      FROM r),
c AS (SELECT label_product, score_band, count(*)::BIGINT AS n_rows FROM b GROUP BY label_product, score_band)
SELECT label_product, score_band, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY label_product) AS share FROM c
