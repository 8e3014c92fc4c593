-- uses: daily_apartments
WITH grouped AS (
    SELECT
        snapshot_date,
        ['district_rooms', 'district', 'rooms', 'all'][grouping(district, rooms) + 1] AS level,
        district, rooms, count(*) AS listings, list_sort(list(m2_price)) AS prices
    FROM daily_apartments
    WHERE m2_price > 0
    GROUP BY snapshot_date, CUBE (district, rooms)
)
SELECT
    * EXCLUDE (prices),
    prices[ceil(listings / 4)::BIGINT] AS q1,
    prices[ceil(listings / 2)::BIGINT] AS median,
    prices[ceil(3 * listings / 4)::BIGINT] AS q3
FROM grouped
