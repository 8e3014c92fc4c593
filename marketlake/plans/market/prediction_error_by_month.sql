WITH versions AS (
    SELECT true AS is_asking, slug, sqm_price, effective_from, effective_to
    FROM stored_apartment_prices
    UNION
    SELECT false, slug, sqm_price, effective_from, effective_to FROM predicted_prices
), usable AS (
    SELECT * FROM versions
    WHERE effective_from IS NOT NULL AND sqm_price > 0 AND isfinite(sqm_price)
), pairs AS (
    SELECT
        slug, asked.sqm_price AS asking, guess.sqm_price AS predicted,
        greatest(asked.effective_from, guess.effective_from) AS starts,
        least(
            asked.effective_to, guess.effective_to,
            (SELECT max(effective_from) FROM stored_apartment_prices)
        ) AS ends
    FROM usable AS asked
    JOIN usable AS guess USING (slug)
    WHERE asked.is_asking AND NOT guess.is_asking
)
SELECT
    date_trunc('month', timezone('UTC', starts))::DATE AS month,
    count(*) AS pairs, count(DISTINCT slug) AS slugs, sum(span) AS overlap_days,
    sum(span * abs(predicted - asking) / asking * 100) / sum(span) AS mape,
    sum(span * asking / predicted) / sum(span) AS mean_ratio
FROM (SELECT *, (epoch_us(ends) - epoch_us(starts)) / 86400e6 AS span FROM pairs)
WHERE span > 0
GROUP BY month
