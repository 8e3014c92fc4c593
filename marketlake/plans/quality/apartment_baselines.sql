-- uses: apartments_normalize
WITH centred AS (
    SELECT *, quantile_disc(ln(sqm_price), 0.5) OVER peers AS log_median
    FROM apartments_normalize
    WHERE district IS NOT NULL AND rooms IS NOT NULL
    WINDOW peers AS (PARTITION BY snapshot_date, district, rooms)
)
SELECT
    snapshot_date, district, rooms, count(*) AS listings, log_median,
    quantile_disc(abs(ln(sqm_price) - log_median), 0.5) AS log_mad,
    if(listings >= 8 AND log_mad > 0, exp(log_median + 3 * log_mad), NULL) AS threshold_price
FROM centred
GROUP BY snapshot_date, district, rooms, log_median
