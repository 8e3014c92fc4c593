-- uses: apartments_apply_corrections
WITH judged AS (
    SELECT
        *,
        price_original / square_original AS unit_before,
        coalesce(unit_before > 300 AND unit_before < 2500, false) AS passed,
        coalesce(sqm_price > 300 AND sqm_price < 2500, false) AS passes
    FROM apartments_apply_corrections
    WHERE square_corrected_by_llm OR price_corrected_by_llm
)
SELECT
    llm_confidence,
    count(*) AS corrected,
    count(*) FILTER (square_corrected_by_llm) AS area_corrected,
    count(*) FILTER (price_corrected_by_llm) AS price_corrected,
    count(*) FILTER (passes AND NOT passed) AS rescued,
    count(*) FILTER (passed AND NOT passes) AS lost,
    count(*) FILTER (NOT passed AND NOT passes) AS still_out
FROM judged
GROUP BY llm_confidence
