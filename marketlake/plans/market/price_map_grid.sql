-- uses: pinned_apartments
WITH cells AS (
    SELECT
        snapshot_date,
        floor(round(longitude * 1e6) / 10000)::INT AS cell_x,
        floor(round(latitude * 1e6) / 10000)::INT AS cell_y,
        count(*) AS listings, quantile_disc(m2_price, 0.5) AS median_price, sum(m2_price) AS total
    FROM pinned_apartments
    GROUP BY ALL
)
SELECT
    cell.* EXCLUDE (total),
    sum(near.listings)::BIGINT AS nearby_listings,
    sum(near.total) / sum(near.listings) AS smoothed_price
FROM cells AS cell
JOIN cells AS near
    ON near.snapshot_date = cell.snapshot_date
    AND abs(near.cell_x - cell.cell_x) <= 1 AND abs(near.cell_y - cell.cell_y) <= 1
GROUP BY ALL
