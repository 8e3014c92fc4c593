-- uses: plots_correct_and_filter, plot_runs
WITH listed AS (
    SELECT * FROM plots_correct_and_filter
), every_run AS (
    SELECT
        slug, run_at, are_price,
        listed.snapshot_date IS NOT NULL AS present,
        lag(struct_pack(are_price)) OVER by_run AS old
    FROM (SELECT slug, min(snapshot_date) AS first_day FROM listed GROUP BY ALL)
    JOIN plot_runs ON snapshot_date >= first_day
    LEFT JOIN listed USING (snapshot_date, slug)
    WINDOW by_run AS (PARTITION BY slug ORDER BY run_at)
), compared AS (
    SELECT
        *,
        present OR old.are_price IS NOT NULL AS is_open,
        are_price IS NOT DISTINCT FROM old.are_price AS same_are_price
    FROM every_run
), turns AS (
    SELECT * FROM compared
    WINDOW by_run AS (PARTITION BY slug ORDER BY run_at)
    QUALIFY is_open <> lag(is_open, 1, false) OVER by_run OR NOT same_are_price
), versions AS (
    SELECT
        slug,
        are_price,
        coalesce((are_price - old.are_price) / nullif(old.are_price, 0) * 100, 0)
            AS are_price_change,
        run_at AS effective_from,
        lead(run_at) OVER (PARTITION BY slug ORDER BY run_at) AS effective_to,
        is_open
    FROM turns
)
SELECT * EXCLUDE (is_open), effective_to IS NULL AS is_current FROM versions WHERE is_open
