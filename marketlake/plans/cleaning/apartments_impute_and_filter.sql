-- uses: apartments_apply_corrections
WITH kept AS (
    SELECT snapshot_date, slug, sqm_price, trunc(square)::INT AS whole
    FROM apartments_apply_corrections
    WHERE sqm_price > 300 AND sqm_price < 2500
)
SELECT
    snapshot_date, slug, micro_district, sqm_price, whole AS square,
    CASE
        WHEN listing.kitchen_square IS NOT NULL THEN listing.kitchen_square.int
        WHEN whole > 120 THEN 15
        WHEN whole < 70 THEN 6
        ELSE round(whole * 0.15)::INT
    END AS kitchen_square,
    if(listing.ceiling_height IS NULL, 3, listing.ceiling_height.double) AS ceiling_height,
    coalesce(toilet, CASE WHEN whole > 140 THEN 3 WHEN whole > 75 THEN 2 ELSE 1 END) AS toilet
FROM kept
JOIN daily_apartments AS listing USING (snapshot_date, slug)
