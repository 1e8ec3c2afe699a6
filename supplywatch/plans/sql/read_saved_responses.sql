-- Distinct saved responses below HTTP 400 with their fetch time parsed (unparsable times stay NULL).
WITH r AS (
    SELECT DISTINCT * FROM api_responses WHERE status_code < 400
)
SELECT data, status_code,
       CASE WHEN regexp_full_match(trim(fetched_at), '[0-9]+') THEN to_timestamp(CAST(trim(fetched_at) AS BIGINT))
            ELSE try_cast(trim(fetched_at) AS TIMESTAMPTZ) END AS fetched_at,
       source, endpoint
FROM r
