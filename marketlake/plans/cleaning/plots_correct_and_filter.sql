-- uses: eligible_plots, parse_model_replies
WITH taken AS (
    SELECT * FROM parse_model_replies SEMI JOIN eligible_plots USING (snapshot_date, slug)
    WHERE kind = 'plots'
), corrected AS (
    SELECT
        snapshot_date, slug, micro_district, purpose,
        coalesce(taken.area, plot.land_square) AS land_square,
        coalesce(taken.price_usd, plot.price_usd) AS price_usd,
        coalesce(taken.price_usd, plot.price_usd) / coalesce(area, plot.land_square) AS are_price,
        taken.confidence AS llm_confidence,
        plot.land_square AS square_original,
        plot.price_usd AS price_original,
        taken.area IS NOT NULL AS square_corrected_by_llm,
        taken.price_usd IS NOT NULL AS price_corrected_by_llm
    FROM plots_normalize AS plot
    LEFT JOIN taken USING (snapshot_date, slug)
)
SELECT * FROM corrected WHERE purpose = 'sown' OR (are_price > 3000 AND are_price < 100000)
