-- uses: apartments_impute_and_filter, apartment_runs
SELECT
    snapshot_date, micro_district AS slug, count(*)::DOUBLE AS object_count,
    sum(sqm_price * square) AS total_price, sum(square)::DOUBLE AS total_square
FROM apartments_impute_and_filter
WHERE micro_district <> 'market'
GROUP BY snapshot_date, micro_district
UNION ALL
SELECT snapshot_date, 'market', count(slug), sum(sqm_price * square), sum(square)
FROM apartment_runs
LEFT JOIN apartments_impute_and_filter USING (snapshot_date)
GROUP BY snapshot_date
