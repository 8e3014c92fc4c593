-- uses: plots_correct_and_filter, plot_runs
SELECT
    slug, longitude, latitude, kept.price_usd, kept.land_square, district, kept.micro_district,
    document, land_location, run_at AS updated_at, kept.purpose, llm_confidence, square_original,
    price_original, square_corrected_by_llm, price_corrected_by_llm
FROM plots_correct_and_filter AS kept
JOIN daily_plots USING (snapshot_date, slug)
JOIN plot_runs USING (snapshot_date)
WHERE next_day IS NULL
