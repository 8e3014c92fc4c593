-- uses: priced_apartments
SELECT
    snapshot_date, micro_district,
    count(*) AS listings, sum(price_usd) AS total_price, sum(square) AS total_area
FROM priced_apartments
WHERE micro_district IS NOT NULL
GROUP BY ALL
