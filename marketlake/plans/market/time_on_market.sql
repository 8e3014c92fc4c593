-- uses: stored_prices
WITH priced AS (
    SELECT
        kind, slug,
        timezone('UTC', effective_from)::DATE AS opened,
        timezone('UTC', effective_to)::DATE AS closed,
        min(opened) OVER (PARTITION BY kind) AS first_day,
        max(opened) OVER (PARTITION BY kind) AS last_day
    FROM stored_prices
    WHERE price IS NOT NULL
), spans AS (
    SELECT
        kind, bool_or(closed IS NULL) AS is_listed,
        greatest(if(is_listed, max(last_day), max(closed)) - min(opened), 0)::INT AS days
    FROM priced
    GROUP BY kind, slug
    HAVING min(opened) > min(first_day)
), counted AS (
    SELECT
        kind, days,
        (sum(count(*)) OVER (PARTITION BY kind ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (NOT is_listed) AS delisted, count(*) FILTER (is_listed) AS still_listed
    FROM spans
    GROUP BY kind, days
)
SELECT *, product(1 - delisted / at_risk) OVER (PARTITION BY kind ORDER BY days) AS survival
FROM counted
