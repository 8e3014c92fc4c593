-- uses: flat_apartments
SELECT row_id, reply_id, suspect.slug, suspect.snapshot_date, m2_price, replied_at
FROM flat_apartments AS suspect
LEFT JOIN model_replies AS answer
    ON kind = 'apartments' AND reply IS NOT NULL
    AND answer.slug = suspect.slug AND answer.snapshot_date = suspect.snapshot_date
    AND abs(epoch_us(replied_at) - epoch_us(landed_at)) <= 86400e6
WHERE suspect.slug IS NOT NULL AND m2_price > 0 AND m2_price NOT BETWEEN 100 AND 5000
