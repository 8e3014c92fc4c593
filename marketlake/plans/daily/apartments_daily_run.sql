-- uses: apartments_impute_and_filter, apartment_runs
WITH listed AS (
    SELECT * FROM apartments_impute_and_filter
), every_run AS (
    SELECT
        slug, run_at, sqm_price,
        listed.snapshot_date IS NOT NULL AS present,
        lag(struct_pack(sqm_price)) OVER by_run AS old
    FROM (SELECT slug, min(snapshot_date) AS first_day FROM listed GROUP BY ALL)
    JOIN apartment_runs ON snapshot_date >= first_day
    LEFT JOIN listed USING (snapshot_date, slug)
    WINDOW by_run AS (PARTITION BY slug ORDER BY run_at)
), compared AS (
    SELECT
        *,
        present OR old.sqm_price IS NOT NULL AS is_open,
        sqm_price IS NOT DISTINCT FROM old.sqm_price AS same_sqm_price
    FROM every_run
), turns AS (
    SELECT * FROM compared
    WINDOW by_run AS (PARTITION BY slug ORDER BY run_at)
    QUALIFY is_open <> lag(is_open, 1, false) OVER by_run OR NOT same_sqm_price
), versions AS (
    SELECT
        slug,
        sqm_price,
        coalesce((sqm_price - old.sqm_price) / nullif(old.sqm_price, 0) * 100, 0)
            AS sqm_price_change,
        run_at AS effective_from,
        lead(run_at) OVER (PARTITION BY slug ORDER BY run_at) AS effective_to,
        is_open
    FROM turns
)
SELECT * EXCLUDE (is_open), effective_to IS NULL AS is_current FROM versions WHERE is_open
