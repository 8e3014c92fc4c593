-- uses: plots_normalize
WITH centred AS (
    SELECT *, quantile_disc(ln(are_price), 0.5) OVER peers AS log_median
    FROM plots_normalize
    WHERE district IS NOT NULL
    WINDOW peers AS (PARTITION BY snapshot_date, district, purpose)
)
SELECT
    snapshot_date, district, purpose, count(*) AS listings, log_median,
    quantile_disc(abs(ln(are_price) - log_median), 0.5) AS log_mad,
    if(listings >= 8 AND log_mad > 0, exp(log_median + 3 * log_mad), NULL) AS threshold_price
FROM centred
GROUP BY snapshot_date, district, purpose, log_median
