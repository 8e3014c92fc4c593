-- uses: flat_apartments
WITH checked AS (
    SELECT *, (m2_price > 0 AND square > 0 AND micro_district IS NOT NULL) IS TRUE AS is_valid
    FROM flat_apartments
    WHERE slug IS NOT NULL
)
SELECT
    snapshot_date, slug, count(*) AS copies, max(row_id) AS kept_row_id,
    min(price_usd) AS min_price, max(price_usd) AS max_price,
    count(DISTINCT [price_usd, square]) > 1 AS conflicting,
    bool_or(is_valid) AND NOT arg_max(is_valid, row_id) AS evicts_valid
FROM checked
GROUP BY snapshot_date, slug
HAVING count(*) > 1
