-- uses: apartments_impute_and_filter, apartment_runs
SELECT
    slug, longitude, latitude, kept.square, kept.kitchen_square, floor, floors, district,
    kept.micro_district, run_at AS updated_at, year, kept.toilet, serie, rooms, condition,
    kept.ceiling_height, llm_confidence, square_original, price_original,
    square_corrected_by_llm, price_corrected_by_llm
FROM apartments_impute_and_filter AS kept
JOIN apartments_apply_corrections USING (snapshot_date, slug)
JOIN daily_apartments USING (snapshot_date, slug)
JOIN apartment_runs USING (snapshot_date)
WHERE next_day IS NULL
