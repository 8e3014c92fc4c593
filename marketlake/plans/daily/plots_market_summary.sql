-- uses: plots_correct_and_filter
SELECT
    snapshot_date, micro_district AS slug, purpose, count(*)::DOUBLE AS object_count,
    sum(are_price * land_square) AS total_price, sum(land_square) AS total_land_square
FROM plots_correct_and_filter
WHERE micro_district <> 'market'
GROUP BY snapshot_date, micro_district, purpose
UNION ALL
SELECT snapshot_date, 'market', purpose, count(*), sum(are_price * land_square), sum(land_square)
FROM plots_correct_and_filter
GROUP BY snapshot_date, purpose
