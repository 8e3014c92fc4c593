WITH distinct_rows AS (
    SELECT DISTINCT * FROM apartment_listings
), texts AS (
    SELECT
        snapshot_date,
        unnest(['slug', 'district', 'micro_district', 'description']) AS field,
        unnest([slug, district, micro_district, description]) AS content
    FROM distinct_rows
), numbers AS (
    SELECT
        snapshot_date,
        unnest(['rooms', 'year', 'toilet']) AS field,
        unnest([rooms, year, toilet]) AS content
    FROM distinct_rows
), choices AS (
    SELECT
        snapshot_date,
        unnest(['square', 'kitchen_square', 'ceiling_height', 'price']) AS field,
        unnest([square, kitchen_square, ceiling_height, prices[2].price]) AS content
    FROM distinct_rows
)
SELECT
    snapshot_date, field, count(*) AS row_count, count(*) - count(content) AS missing,
    count(*) FILTER (NOT regexp_matches(content, '[^\t-\r\x85\pZ]')) AS blank,
    NULL::BIGINT AS as_double, NULL::BIGINT AS as_int
FROM texts
GROUP BY snapshot_date, field
UNION ALL
SELECT snapshot_date, field, count(*), count(*) - count(content), NULL, NULL, NULL
FROM numbers
GROUP BY snapshot_date, field
UNION ALL
SELECT
    snapshot_date, field, count(*), count(*) - count(coalesce(content.double, content.int)), NULL,
    count(content.double), count(content.int) FILTER (content.double IS NULL)
FROM choices
GROUP BY snapshot_date, field
