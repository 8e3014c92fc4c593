-- uses: flat_apartments
SELECT *
FROM flat_apartments
WHERE slug IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_date, slug)
