-- Release count and the newest release tag (by creation time, then release id).
WITH pages AS (
    SELECT DISTINCT * FROM release_raw
),
items AS (
    SELECT fetched_at,
           unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '[{"id":"BIGINT","tag_name":"VARCHAR","name":"VARCHAR","body":"VARCHAR","draft":"BOOLEAN","prerelease":"BOOLEAN","created_at":"VARCHAR","published_at":"VARCHAR","author":{"login":"VARCHAR"}}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
),
releases AS (
    SELECT e.id AS release_id, e.tag_name AS tag, try_cast(e.created_at AS TIMESTAMPTZ) AS created_at
    FROM items WHERE e.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY fetched_at DESC) = 1
)
SELECT count(*) AS release_count,
       (SELECT tag FROM releases ORDER BY created_at DESC NULLS LAST, release_id DESC LIMIT 1) AS latest_tag
FROM releases
