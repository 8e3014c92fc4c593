-- uses: apartment_baselines
WITH settings AS (
    SELECT *, unnest([8, 30]) AS min_group_size
    FROM (SELECT *, unnest([2, 2.5, 3, 4, 5])::DOUBLE AS mad_k FROM apartments_normalize)
), judged AS (
    SELECT
        *,
        sqm_price NOT BETWEEN 100 AND 5000 AS outside,
        listings >= min_group_size AND log_mad > 0
            AND ln(sqm_price) - (log_median + mad_k * log_mad) > 1e-9 AS above,
        regexp_matches(description, '[^\t-\r\x85\pZ]') AS described
    FROM settings
    LEFT JOIN apartment_baselines USING (snapshot_date, district, rooms)
)
SELECT
    snapshot_date, mad_k, min_group_size,
    count(*) AS listings,
    count(*) FILTER (outside OR above) AS flagged,
    count(*) FILTER (above AND NOT outside) AS group_only,
    count(*) FILTER ((outside OR above) AND described) AS eligible
FROM judged
GROUP BY ALL
