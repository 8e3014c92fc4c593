-- uses: plots_market_summary, plot_runs
WITH listed AS (
    SELECT * FROM plots_market_summary
), every_run AS (
    SELECT
        slug, purpose, run_at, object_count, total_price, total_land_square,
        listed.snapshot_date IS NOT NULL AS present,
        lag(struct_pack(object_count, total_price, total_land_square)) OVER by_run AS old
    FROM (SELECT slug, purpose, min(snapshot_date) AS first_day FROM listed GROUP BY ALL)
    JOIN plot_runs ON snapshot_date >= first_day
    LEFT JOIN listed USING (snapshot_date, slug, purpose)
    WINDOW by_run AS (PARTITION BY slug, purpose ORDER BY run_at)
), compared AS (
    SELECT
        *,
        present OR coalesce(old.object_count, old.total_price, old.total_land_square) IS NOT NULL
            AS is_open,
        coalesce(
            abs(object_count - old.object_count)
                <= 1e-9 * greatest(abs(object_count), abs(old.object_count)),
            object_count IS NOT DISTINCT FROM old.object_count
        ) AS same_object_count,
        coalesce(
            abs(total_price - old.total_price)
                <= 1e-9 * greatest(abs(total_price), abs(old.total_price)),
            total_price IS NOT DISTINCT FROM old.total_price
        ) AS same_total_price,
        coalesce(
            abs(total_land_square - old.total_land_square)
                <= 1e-9 * greatest(abs(total_land_square), abs(old.total_land_square)),
            total_land_square IS NOT DISTINCT FROM old.total_land_square
        ) AS same_total_land_square
    FROM every_run
), turns AS (
    SELECT * FROM compared
    WINDOW by_run AS (PARTITION BY slug, purpose ORDER BY run_at)
    QUALIFY is_open <> lag(is_open, 1, false) OVER by_run
        OR NOT (same_object_count AND same_total_price AND same_total_land_square)
), versions AS (
    SELECT
        slug, purpose,
        object_count,
        CASE WHEN same_object_count THEN 0 ELSE coalesce(
            (object_count - old.object_count) / nullif(old.object_count, 0) * 100, 0
        ) END AS object_count_change,
        total_price,
        CASE WHEN same_total_price THEN 0 ELSE coalesce(
            (total_price - old.total_price) / nullif(old.total_price, 0) * 100, 0
        ) END AS total_price_change,
        total_land_square,
        CASE WHEN same_total_land_square THEN 0 ELSE coalesce(
            (total_land_square - old.total_land_square) / nullif(old.total_land_square, 0) * 100, 0
        ) END AS total_land_square_change,
        run_at AS effective_from,
        lead(run_at) OVER (PARTITION BY slug, purpose ORDER BY run_at) AS effective_to,
        is_open
    FROM turns
)
SELECT * EXCLUDE (is_open), effective_to IS NULL AS is_current FROM versions WHERE is_open
