-- uses: eligible_apartments, parse_model_replies
WITH taken AS (
    SELECT * FROM parse_model_replies SEMI JOIN eligible_apartments USING (snapshot_date, slug)
    WHERE kind = 'apartments'
)
SELECT
    snapshot_date, slug,
    coalesce(taken.area, listing.square) AS square,
    coalesce(taken.price_usd, listing.price_usd) AS price_usd,
    coalesce(taken.price_usd, listing.price_usd) / coalesce(area, listing.square) AS sqm_price,
    taken.confidence AS llm_confidence,
    listing.square AS square_original,
    listing.price_usd AS price_original,
    taken.area IS NOT NULL AS square_corrected_by_llm,
    taken.price_usd IS NOT NULL AS price_corrected_by_llm
FROM apartments_normalize AS listing
LEFT JOIN taken USING (snapshot_date, slug)
