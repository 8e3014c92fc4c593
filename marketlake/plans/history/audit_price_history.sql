-- uses: stored_prices
WITH versions AS (
    SELECT *, count(*) AS copies FROM stored_prices GROUP BY ALL
), checked AS (
    SELECT
        *,
        count(*) FILTER (is_current) OVER (PARTITION BY kind, slug) AS current_rows,
        EXISTS (
            SELECT 1 FROM versions AS earlier
            WHERE earlier.kind = this.kind AND earlier.slug = this.slug
                AND earlier.effective_from < this.effective_from
                AND coalesce(this.effective_from < earlier.effective_to, true)
        ) AS starts_too_soon
    FROM versions AS this
), findings (kind, slug, problem, found) AS (
    SELECT kind, slug, 'repeated', copies - 1 FROM checked WHERE copies > 1
    UNION ALL
    SELECT kind, slug, 'several_current', 1 FROM checked WHERE is_current AND current_rows > 1
    UNION ALL
    SELECT kind, slug, 'flag_mismatch', 1 FROM checked WHERE is_current <> (effective_to IS NULL)
    UNION ALL
    SELECT kind, slug, 'inverted', 1 FROM checked WHERE effective_to <= effective_from
    UNION ALL
    SELECT kind, slug, 'overlap', 1 FROM checked WHERE starts_too_soon
    UNION ALL
    SELECT kind, slug, 'bad_price', 1 FROM checked WHERE price <= 0
)
SELECT kind, slug, problem, sum(found)::BIGINT AS row_count FROM findings GROUP BY ALL
