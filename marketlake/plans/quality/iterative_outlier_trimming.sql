-- uses: daily_apartments
WITH RECURSIVE judged AS (
    SELECT
        snapshot_date, district, rooms, slug, m2_price, 0 AS round,
        false AS is_removed, true AS goes_on
    FROM daily_apartments
    WHERE m2_price > 0 AND district IS NOT NULL AND rooms IS NOT NULL
    UNION ALL (
        WITH centred AS (
            SELECT *, quantile_disc(ln(m2_price), 0.5) OVER peers AS m, count(*) OVER peers AS n
            FROM judged
            WHERE goes_on AND NOT is_removed
            WINDOW peers AS (PARTITION BY snapshot_date, district, rooms)
        ), spread AS (
            SELECT
                *,
                quantile_disc(abs(ln(m2_price) - m), 0.5)
                    OVER (PARTITION BY snapshot_date, district, rooms) AS d,
                n >= 8 AND d > 0 AND ln(m2_price) - (m + 3 * d) > 1e-9 AS is_above
            FROM centred
        )
        SELECT
            snapshot_date, district, rooms, slug, m2_price, round + 1,
            is_above, bool_or(is_above) OVER (PARTITION BY snapshot_date, district, rooms)
        FROM spread
    )
)
SELECT snapshot_date, slug, m2_price, round FROM judged WHERE is_removed
