SELECT
    snapshot_date,
    row_number() OVER by_day AS run,
    timezone('UTC', snapshot_date + INTERVAL 1 HOUR) AS run_at,
    lag(snapshot_date) OVER by_day AS previous_day,
    lead(snapshot_date) OVER by_day AS next_day,
    timezone('UTC', lead(snapshot_date) OVER by_day + INTERVAL 1 HOUR) AS next_run_at
FROM (SELECT DISTINCT snapshot_date FROM apartment_listings)
WINDOW by_day AS (ORDER BY snapshot_date)
