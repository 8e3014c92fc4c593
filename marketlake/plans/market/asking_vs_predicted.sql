-- uses: apartments_impute_and_filter
WITH pairs AS (
    SELECT
        slug, 'https://listings.example/details/' || slug AS url, square,
        asked.sqm_price AS fact_sqm_price, guess.sqm_price AS predicted_sqm_price,
        if(isfinite(guess.sqm_price), asked.sqm_price / nullif(guess.sqm_price, 0), NULL) AS ratio
    FROM apartments_impute_and_filter AS asked
    JOIN predicted_prices AS guess USING (slug)
    WHERE is_current AND snapshot_date = (SELECT max(snapshot_date) FROM apartment_listings)
)
SELECT
    row_number() OVER (ORDER BY ratio NULLS LAST, slug, predicted_sqm_price NULLS LAST) AS rank, *
FROM pairs
