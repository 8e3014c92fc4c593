WITH priced AS (
    SELECT slug, sqm_price, effective_from, coalesce(effective_to, 'infinity') AS ends
    FROM stored_apartment_prices
    WHERE sqm_price IS NOT NULL AND ends > effective_from
), starts AS (
    SELECT DISTINCT slug, sqm_price, effective_from
    FROM priced AS this
    WHERE NOT EXISTS (
        SELECT 1 FROM priced AS earlier
        WHERE earlier.slug = this.slug AND earlier.sqm_price = this.sqm_price
            AND earlier.effective_from < this.effective_from AND this.effective_from <= earlier.ends
    )
)
SELECT
    slug, sqm_price, starts.effective_from,
    nullif(max(ends), 'infinity') AS effective_to,
    max(ends) = 'infinity' AS is_current,
    count(*) AS merged_rows
FROM priced
ASOF JOIN starts USING (slug, sqm_price, effective_from)
GROUP BY ALL
