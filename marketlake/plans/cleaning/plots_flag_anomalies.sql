-- uses: plots_normalize
WITH centred AS (
    SELECT *, quantile_disc(ln(are_price), 0.5) OVER peers AS m, count(*) OVER peers AS n
    FROM plots_normalize
    WINDOW peers AS (PARTITION BY snapshot_date, district, purpose)
), spread AS (
    SELECT *, quantile_disc(abs(ln(are_price) - m), 0.5) OVER peers AS d
    FROM centred
    WINDOW peers AS (PARTITION BY snapshot_date, district, purpose)
)
SELECT
    snapshot_date, slug, are_price,
    are_price NOT BETWEEN 50 AND 80000 AS outside_prior,
    district IS NOT NULL AND purpose IS NOT NULL AND n >= 8 AND d > 0
        AND ln(are_price) - (m + 3 * d) > 1e-9 AS above_group,
    outside_prior OR above_group AS is_anomaly
FROM spread
