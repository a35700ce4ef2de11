SELECT price_usd, lat, lon, score, score_product FROM listings
