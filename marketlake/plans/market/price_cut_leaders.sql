WITH offers AS (
    SELECT
        slug,
        max(sqm_price) AS peak_price,
        first(sqm_price ORDER BY effective_from DESC, sqm_price) FILTER (is_current)
            AS current_price,
        (peak_price - current_price) / peak_price * 100 AS drop_pct,
        (count(DISTINCT effective_from) FILTER (sqm_price_change < 0))::INT AS cuts
    FROM stored_apartment_prices
    WHERE sqm_price > 0
    GROUP BY slug
)
SELECT (row_number() OVER (ORDER BY round(drop_pct, 6) DESC, slug))::INT AS rank, *
FROM offers
WHERE drop_pct > 0
QUALIFY rank <= 100
