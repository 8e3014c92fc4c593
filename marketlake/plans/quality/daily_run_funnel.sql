-- uses: listing_rows, apartments_impute_and_filter, plots_correct_and_filter
WITH passed (kind, snapshot_date, slug, step) AS (
    SELECT 'apartments', snapshot_date, slug, if(is_anomaly, 'flagged', 'plain')
    FROM apartments_flag_anomalies
    UNION ALL
    SELECT 'plots', snapshot_date, slug, if(is_anomaly, 'flagged', 'plain')
    FROM plots_flag_anomalies
    UNION ALL
    SELECT 'apartments', snapshot_date, slug, 'eligible' FROM eligible_apartments
    UNION ALL
    SELECT 'plots', snapshot_date, slug, 'eligible' FROM eligible_plots
    UNION ALL
    SELECT 'apartments', snapshot_date, slug, 'published' FROM apartments_impute_and_filter
    UNION ALL
    SELECT 'plots', snapshot_date, slug, 'published' FROM plots_correct_and_filter
), arrived AS (
    SELECT kind, snapshot_date, count(*) AS raw_rows, count(DISTINCT slug) AS slugs
    FROM listing_rows
    GROUP BY ALL
)
SELECT
    kind, snapshot_date, raw_rows, slugs,
    count(*) FILTER (step IN ('flagged', 'plain')) AS valid,
    count(*) FILTER (step = 'flagged') AS flagged,
    count(*) FILTER (step = 'eligible') AS eligible,
    count(coalesce(area, price_usd)) FILTER (step = 'eligible') AS corrected,
    count(*) FILTER (step = 'published') AS published
FROM arrived
LEFT JOIN passed USING (kind, snapshot_date)
LEFT JOIN parse_model_replies USING (kind, snapshot_date, slug)
GROUP BY ALL
