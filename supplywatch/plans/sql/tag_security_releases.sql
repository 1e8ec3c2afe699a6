-- Whether each release's notes mention security, CVE or vulnerability.
WITH pages AS (
    SELECT DISTINCT * FROM release_raw
),
items AS (
    SELECT fetched_at, unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data, '[{"id":"BIGINT","body":"VARCHAR"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
)
SELECT e.id AS release_id,
       contains(lower(e.body), 'security') OR contains(lower(e.body), 'cve') OR contains(lower(e.body), 'vulnerability') AS is_security_release
FROM items
WHERE e.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY fetched_at DESC) = 1
