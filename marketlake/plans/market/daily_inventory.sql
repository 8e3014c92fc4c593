WITH calendar AS (
    SELECT unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT timezone('UTC', effective_from)::DATE AS opened FROM stored_apartment_prices)
), winners AS (
    SELECT day, slug, sqm_price
    FROM (SELECT day, timezone('UTC', day + INTERVAL 12 HOUR) AS noon FROM calendar)
    JOIN stored_apartment_prices
        ON effective_from <= noon AND noon < coalesce(effective_to, 'infinity')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, slug ORDER BY effective_from DESC, sqm_price DESC NULLS LAST
    )
)
SELECT
    day, count(sqm_price) AS listings, count(slug) - count(sqm_price) AS tombstones,
    avg(sqm_price) AS mean_price, quantile_disc(sqm_price, 0.5) AS median_price
FROM calendar
LEFT JOIN winners USING (day)
GROUP BY day
