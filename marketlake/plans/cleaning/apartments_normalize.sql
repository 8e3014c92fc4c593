-- uses: daily_apartments
SELECT
    snapshot_date, slug, row_id, longitude, latitude, m2_price::DOUBLE AS sqm_price, price_usd,
    square, district, micro_district, rooms, description
FROM daily_apartments
WHERE m2_price > 0 AND square > 0 AND micro_district IS NOT NULL
