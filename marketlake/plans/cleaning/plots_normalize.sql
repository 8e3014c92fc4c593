-- uses: daily_plots
SELECT
    snapshot_date, slug, row_id, longitude, latitude, are_price::DOUBLE AS are_price, price_usd,
    land_square, district, micro_district, document, purpose, land_location, description
FROM daily_plots
WHERE are_price > 0 AND land_square > 0 AND micro_district IS NOT NULL AND purpose IS NOT NULL
