-- uses: apartments_flag_anomalies
SELECT listing.*
FROM apartments_normalize AS listing
JOIN apartments_flag_anomalies USING (snapshot_date, slug)
WHERE is_anomaly AND regexp_matches(description, '[^\t-\r\x85\pZ]')
