SELECT price_area, ts, price_sek_kwh
FROM spot_prices
QUALIFY row_number() OVER (PARTITION BY price_area, ts ORDER BY published_at DESC, price_id DESC) = 1
