SELECT id, url, len(reasons) = 0 AS valid, reasons FROM (
  SELECT id, url, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(retrieved, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                           AND try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_retrieved' END,
    CASE WHEN title IS NULL OR trim(regexp_replace(title, '\s', ' ', 'g')) = '' OR title = 'None' THEN 'no_title' END,
    CASE WHEN price_usd IS NOT NULL AND (isnan(price_usd) OR price_usd < 0 OR price_usd > 1000000) THEN 'bad_price' END,
    CASE WHEN (lat IS NULL) <> (lon IS NULL) OR coalesce(isnan(lat), false) OR coalesce(isnan(lon), false)
              OR coalesce(lat < -90 OR lat > 90, false) OR coalesce(lon < -180 OR lon > 180, false) THEN 'bad_position' END,
    CASE WHEN label_product IS NOT NULL
              AND label_product NOT IN ('a real animal', 'an animal body part', 'a toy', 'a picture or print', 'not an animal product')
         THEN 'bad_label' END], lambda x: x IS NOT NULL) AS reasons
  FROM listings)
