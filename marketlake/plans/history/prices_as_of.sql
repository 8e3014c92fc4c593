-- uses: stored_prices
WITH instants (side, instant) AS (
    VALUES ('before', TIMESTAMPTZ '2025-01-15 00:00:00+00'),
        ('after', TIMESTAMPTZ '2025-02-15 00:00:00+00')
), winners AS (
    SELECT *
    FROM stored_prices
    JOIN instants ON effective_from <= instant AND instant < coalesce(effective_to, 'infinity')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY kind, slug, side ORDER BY effective_from DESC, price DESC NULLS LAST
    )
)
SELECT
    kind, slug,
    max(price) FILTER (side = 'before') AS price_before,
    max(price) FILTER (side = 'after') AS price_after,
    (price_after - price_before) / nullif(price_before, 0) * 100 AS change_pct
FROM winners
WHERE price IS NOT NULL
GROUP BY kind, slug
