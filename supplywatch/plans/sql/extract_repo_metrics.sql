-- Repository metrics by JSON path extraction; invalid JSON keeps its row with NULL values.
WITH pages AS (
    SELECT DISTINCT * FROM repo_raw
),
v AS (
    SELECT fetched_at, ingestion_date, CASE WHEN json_valid(raw_data) THEN raw_data END AS j FROM pages
)
SELECT json_extract_string(j, '$.full_name') AS repo_name,
       try_cast(json_extract(j, '$.stargazers_count') AS INTEGER) AS stars,
       try_cast(json_extract(j, '$.forks_count') AS INTEGER) AS forks,
       try_cast(json_extract(j, '$.open_issues_count') AS INTEGER) AS open_issues,
       try_cast(json_extract(j, '$.subscribers_count') AS INTEGER) AS watchers,
       try_cast(json_extract(j, '$.size') AS INTEGER) AS repo_size_kb,
       json_extract_string(j, '$.language') AS primary_language,
       fetched_at AS snapshot_at, ingestion_date AS snapshot_date
FROM v
