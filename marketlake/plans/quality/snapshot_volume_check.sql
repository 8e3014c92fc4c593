-- uses: listing_rows
WITH snapshots AS (
    SELECT kind, snapshot_date, list_distinct(list(slug)) AS present FROM listing_rows GROUP BY ALL
), calendar AS (
    SELECT
        kind,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM snapshots
    GROUP BY kind
)
SELECT
    kind, snapshot_date,
    coalesce(len(today.present), 0) AS slugs,
    len(previous.present) AS previous_slugs,
    if(previous_slugs IS NULL, NULL,
        coalesce(len(list_intersect(previous.present, today.present)), 0)) AS carried,
    CASE
        WHEN today.kind IS NULL THEN 'missing'
        WHEN carried < 0.8 * previous_slugs THEN 'partial'
        ELSE 'ok'
    END AS status
FROM calendar
LEFT JOIN snapshots AS today USING (kind, snapshot_date)
ASOF LEFT JOIN (SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM snapshots) AS previous
    USING (kind, snapshot_date)
