-- uses: plots_flag_anomalies
SELECT listing.*
FROM plots_normalize AS listing
JOIN plots_flag_anomalies USING (snapshot_date, slug)
WHERE is_anomaly AND regexp_matches(description, '[^\t-\r\x85\pZ]')
