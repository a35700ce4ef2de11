WITH r AS (SELECT id, CASE WHEN lower(trim(location)) NOT IN ('', 'none', 'null') THEN lower(trim(location)) END AS place,
                  CASE WHEN lower(trim(country)) NOT IN ('', 'none', 'null') THEN country END AS country,
                  coalesce(NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
                           AND NOT (lat = 0.0 AND lon = 0.0), false) AS valid, lat, lon
           FROM (SELECT DISTINCT * FROM listings)),
positions AS (SELECT place, median(lat) AS lat, median(lon) AS lon FROM r WHERE valid AND place IS NOT NULL GROUP BY place),
counts AS (SELECT place, country, count(*) AS n FROM r WHERE place IS NOT NULL AND country IS NOT NULL GROUP BY place, country),
countries AS (SELECT place, country FROM counts QUALIFY row_number() OVER (PARTITION BY place ORDER BY n DESC, country) = 1)
SELECT r.id, coalesce(r.country, c.country) AS country, CASE WHEN valid THEN r.lat ELSE p.lat END AS lat,
       CASE WHEN valid THEN r.lon ELSE p.lon END AS lon, r.country IS NULL AND c.country IS NOT NULL AS country_filled,
       NOT valid AND p.lat IS NOT NULL AS position_filled
FROM r LEFT JOIN positions p USING (place) LEFT JOIN countries c USING (place)
