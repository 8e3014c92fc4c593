-- uses: apartments_market_summary
WITH listed AS (
    SELECT * FROM apartments_market_summary
), every_run AS (
    SELECT
        slug, run_at, object_count, total_price, total_square,
        listed.snapshot_date IS NOT NULL AS present,
        lag(struct_pack(object_count, total_price, total_square)) OVER by_run AS old
    FROM (SELECT slug, min(snapshot_date) AS first_day FROM listed GROUP BY ALL)
    JOIN apartment_runs ON snapshot_date >= first_day
    LEFT JOIN listed USING (snapshot_date, slug)
    WINDOW by_run AS (PARTITION BY slug ORDER BY run_at)
), compared AS (
    SELECT
        *,
        present OR coalesce(old.object_count, old.total_price, old.total_square) IS NOT NULL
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
            abs(total_square - old.total_square)
                <= 1e-9 * greatest(abs(total_square), abs(old.total_square)),
            total_square IS NOT DISTINCT FROM old.total_square
        ) AS same_total_square
    FROM every_run
), turns AS (
    SELECT * FROM compared
    WINDOW by_run AS (PARTITION BY slug ORDER BY run_at)
    QUALIFY is_open <> lag(is_open, 1, false) OVER by_run
        OR NOT (same_object_count AND same_total_price AND same_total_square)
), versions AS (
    SELECT
        slug,
        object_count,
        CASE WHEN same_object_count THEN 0 ELSE coalesce(
            (object_count - old.object_count) / nullif(old.object_count, 0) * 100, 0
        ) END AS object_count_change,
        total_price,
        CASE WHEN same_total_price THEN 0 ELSE coalesce(
            (total_price - old.total_price) / nullif(old.total_price, 0) * 100, 0
        ) END AS total_price_change,
        total_square,
        CASE WHEN same_total_square THEN 0 ELSE coalesce(
            (total_square - old.total_square) / nullif(old.total_square, 0) * 100, 0
        ) END AS total_square_change,
        run_at AS effective_from,
        lead(run_at) OVER (PARTITION BY slug ORDER BY run_at) AS effective_to,
        is_open
    FROM turns
)
SELECT * EXCLUDE (is_open), effective_to IS NULL AS is_current FROM versions WHERE is_open
