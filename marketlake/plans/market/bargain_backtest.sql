WITH calendar AS (
    SELECT unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', effective_from)::DATE AS opened FROM stored_apartment_prices)
), versions AS (
    SELECT true AS is_asked, slug, sqm_price, effective_from, effective_to
    FROM stored_apartment_prices
    UNION ALL
    SELECT false, slug, sqm_price, effective_from, effective_to
    FROM predicted_prices
    WHERE sqm_price > 0 AND isfinite(sqm_price)
), winners AS (
    SELECT is_asked, day, slug, sqm_price
    FROM (SELECT day, timezone('UTC', day + INTERVAL 12 HOUR) AS noon FROM calendar)
    JOIN versions ON effective_from <= noon AND noon < coalesce(effective_to, 'infinity')
    QUALIFY sqm_price > 0 AND 1 = row_number() OVER (
        PARTITION BY is_asked, day, slug ORDER BY effective_from DESC, sqm_price DESC NULLS LAST
    )
), ranked AS (
    SELECT
        asked.day, asked.sqm_price / guess.sqm_price AS ratio,
        sign(later.sqm_price - asked.sqm_price) AS move,
        10 * (row_number() OVER (PARTITION BY asked.day ORDER BY ratio, asked.slug) - 1)
            // count(*) OVER (PARTITION BY asked.day) + 1 AS decile
    FROM winners AS asked
    JOIN winners AS guess ON NOT guess.is_asked AND guess.slug = asked.slug AND guess.day = asked.day
    LEFT JOIN winners AS later
        ON later.is_asked AND later.slug = asked.slug AND later.day = asked.day + 14
    WHERE asked.is_asked AND asked.day + 14 IN (SELECT day FROM calendar)
)
SELECT
    day, decile, count(*) AS listings, max(ratio) AS max_ratio, count(*) - count(move) AS gone,
    count(*) FILTER (move < 0) AS cut, count(*) FILTER (move > 0) AS raised
FROM ranked
GROUP BY day, decile
