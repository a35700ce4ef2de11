WITH a AS (SELECT DISTINCT ON (id) id, price_usd, try_strptime(retrieved, '%Y-%m-%d %H:%M:%S')::DATE AS day FROM listings),
p AS (SELECT a.*, amount, upper(trim(currency)) AS currency FROM a LEFT JOIN listing_prices USING (id)),
r AS (SELECT upper(trim(currency)) AS currency, day, max(usd_per_unit) AS usd FROM exchange_rates
      WHERE usd_per_unit > 0 AND NOT isnan(usd_per_unit) GROUP BY ALL),
e AS (SELECT p.*, r.usd AS rate, amount * r.usd AS expected_usd FROM p ASOF LEFT JOIN r ON p.currency = r.currency AND p.day >= r.day)
SELECT id, price_usd, amount, currency, rate, expected_usd,
       CASE WHEN price_usd IS NULL OR isnan(price_usd) OR amount IS NULL OR isnan(amount) THEN 'no_price'
            WHEN rate IS NULL THEN 'no_rate'
            WHEN abs(price_usd - expected_usd) <= greatest(0.01, 0.02 * greatest(abs(price_usd), abs(expected_usd))) THEN 'ok'
            WHEN abs(price_usd - amount) <= greatest(0.01, 0.02 * greatest(abs(price_usd), abs(amount))) THEN 'not_converted'
            ELSE 'wrong' END AS verdict
FROM e
