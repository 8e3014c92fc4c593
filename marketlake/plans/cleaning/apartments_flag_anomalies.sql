-- uses: apartments_normalize
WITH centred AS (
    SELECT *, quantile_disc(ln(sqm_price), 0.5) OVER peers AS m, count(*) OVER peers AS n
    FROM apartments_normalize
    WINDOW peers AS (PARTITION BY snapshot_date, district, rooms)
), spread AS (
    SELECT *, quantile_disc(abs(ln(sqm_price) - m), 0.5) OVER peers AS d
    FROM centred
    WINDOW peers AS (PARTITION BY snapshot_date, district, rooms)
)
SELECT
    snapshot_date, slug, sqm_price,
    sqm_price NOT BETWEEN 100 AND 5000 AS outside_prior,
    district IS NOT NULL AND rooms IS NOT NULL AND n >= 8 AND d > 0
        AND ln(sqm_price) - (m + 3 * d) > 1e-9 AS above_group,
    outside_prior OR above_group AS is_anomaly
FROM spread
