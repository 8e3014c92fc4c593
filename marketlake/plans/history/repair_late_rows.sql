-- uses: flat_apartments, apartment_runs
WITH sides AS (
    SELECT 'insert' AS action, * FROM flat_apartments
    UNION ALL
    SELECT 'delete', * FROM flat_apartments
    WHERE timezone('UTC', landed_at) < snapshot_date + INTERVAL 2 HOUR
), counting AS (
    SELECT * FROM sides
    WHERE slug IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY action, snapshot_date, slug)
), listed AS (
    SELECT *, run - row_number() OVER (PARTITION BY action, slug, m2_price ORDER BY run) AS stretch
    FROM counting
    JOIN apartment_runs USING (snapshot_date)
    WHERE m2_price > 0
), versions AS (
    SELECT
        action, slug, min(snapshot_date) AS valid_from, arg_max_null(next_day, run) AS valid_to,
        m2_price
    FROM listed
    GROUP BY action, slug, m2_price, stretch
)
SELECT * FROM versions
QUALIFY count(*) OVER (PARTITION BY slug, valid_from, valid_to, m2_price) = 1
