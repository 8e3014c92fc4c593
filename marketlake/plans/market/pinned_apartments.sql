-- uses: daily_apartments
SELECT * FROM daily_apartments
WHERE m2_price > 300 AND m2_price < 2500
    AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
    AND NOT (longitude = 0 AND latitude = 0)
