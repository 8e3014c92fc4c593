-- uses: stream_market_totals
SELECT
    today.micro_district, today.snapshot_date, today.listings,
    today.total_price / today.total_area AS sqm_price,
    sum(past.total_price) FILTER (past.snapshot_date > today.snapshot_date - 7)
        / sum(past.total_area) FILTER (past.snapshot_date > today.snapshot_date - 7)
        AS sqm_price_7d,
    (count(*) FILTER (past.snapshot_date > today.snapshot_date - 7))::INT AS days_7d,
    max(today.total_price / today.total_area / (past.total_price / past.total_area))
        FILTER (past.snapshot_date = today.snapshot_date - 7) AS week_ratio
FROM stream_market_totals AS today
JOIN stream_market_totals AS past
    ON past.micro_district = today.micro_district
    AND today.snapshot_date - past.snapshot_date BETWEEN 0 AND 7
GROUP BY ALL
