WITH last_replies AS (
    SELECT *, regexp_replace(reply, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed
    FROM model_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY kind, slug, snapshot_date)
), taken AS (
    SELECT
        *,
        if(json_valid(trimmed), trimmed, regexp_extract(trimmed, '(?s)\{.*\}')) AS candidate,
        if(json_valid(candidate) AND starts_with(candidate, '{'), candidate, NULL)::JSON AS answer
    FROM last_replies
), members AS (
    SELECT
        *,
        json_extract(answer, if(kind = 'apartments', 'actual_square_m2', 'actual_square_are')) AS a,
        json_extract(answer, 'actual_price_usd') AS p,
        json_extract(answer, 'confidence') AS c
    FROM taken
)
SELECT
    kind, slug, snapshot_date, reply_id, answer IS NOT NULL AS parsed,
    nullif(if(regexp_matches(a, '^[0-9]'), try_cast(a AS DOUBLE), NULL), 0) AS area,
    nullif(if(regexp_matches(p, '^[0-9]'), try_cast(p AS DOUBLE), NULL), 0) AS price_usd,
    if(json_type(c) = 'VARCHAR', json_extract_string(c, '$'), NULL) AS confidence
FROM members
