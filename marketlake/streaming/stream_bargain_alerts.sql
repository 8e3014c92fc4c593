-- uses: flat_apartments
SELECT
    row_id, slug, landed_at, m2_price, sqm_price AS predicted_sqm_price,
    m2_price / sqm_price AS ratio
FROM flat_apartments
JOIN predicted_prices USING (slug)
WHERE m2_price > 300 AND m2_price < 2500 AND sqm_price > 0 AND isfinite(sqm_price)
    AND effective_from <= landed_at AND landed_at < coalesce(effective_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY effective_from DESC, sqm_price DESC) = 1
    AND ratio < 0.8
