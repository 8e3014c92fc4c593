-- uses: daily_apartments, apartment_runs
WITH listed AS (
    SELECT * FROM daily_apartments
), every_run AS (
    SELECT
        slug, run_at, micro_district, condition, square,
        listed.snapshot_date IS NOT NULL AS present,
        lag(struct_pack(micro_district, condition, square)) OVER by_run AS old
    FROM (SELECT slug, min(snapshot_date) AS first_day FROM listed GROUP BY ALL)
    JOIN apartment_runs ON snapshot_date >= first_day
    LEFT JOIN listed USING (snapshot_date, slug)
    WINDOW by_run AS (PARTITION BY slug ORDER BY run_at)
), compared AS (
    SELECT
        *,
        present
            AS is_open,
        micro_district IS NOT DISTINCT FROM old.micro_district AS same_micro_district,
        condition IS NOT DISTINCT FROM old.condition AS same_condition,
        square IS NOT DISTINCT FROM old.square AS same_square
    FROM every_run
), turns AS (
    SELECT * FROM compared
    WINDOW by_run AS (PARTITION BY slug ORDER BY run_at)
    QUALIFY is_open <> lag(is_open, 1, false) OVER by_run
        OR NOT (same_micro_district AND same_condition AND same_square)
), versions AS (
    SELECT
        slug,
        micro_district,
        condition,
        square,
        coalesce((square - old.square) / nullif(old.square, 0) * 100, 0)
            AS square_change,
        run_at AS effective_from,
        lead(run_at) OVER (PARTITION BY slug ORDER BY run_at) AS effective_to,
        is_open
    FROM turns
)
SELECT * EXCLUDE (is_open), effective_to IS NULL AS is_current FROM versions WHERE is_open
