-- uses: flat_apartments, flat_plots
WITH raw (kind, row_id, snapshot_date, slug, unit_price, area, micro_district, purpose) AS (
    SELECT 'apartments', row_id, snapshot_date, slug, m2_price, square, micro_district, 'home'
    FROM flat_apartments
    UNION ALL
    SELECT 'plots', row_id, snapshot_date, slug, are_price, land_square, micro_district, purpose
    FROM flat_plots
)
SELECT
    kind, row_id, snapshot_date, slug,
    CASE
        WHEN slug IS NULL THEN 'no_slug'
        WHEN row_id < max(row_id) OVER (PARTITION BY kind, snapshot_date, slug) THEN 'superseded'
        WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_unit_price'
        WHEN coalesce(area, 0) <= 0 THEN 'bad_area'
        WHEN micro_district IS NULL THEN 'no_micro_district'
        WHEN purpose IS NULL THEN 'no_purpose'
    END AS reason
FROM raw
QUALIFY reason IS NOT NULL
