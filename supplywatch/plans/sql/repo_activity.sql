-- Each repository's newest snapshot (ties: more stars, then more forks).
WITH pages AS (
    SELECT DISTINCT * FROM repo_raw
),
doc AS (
    SELECT fetched_at, ingestion_date,
           CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '{"full_name":"VARCHAR","stargazers_count":"INTEGER","forks_count":"INTEGER","open_issues_count":"INTEGER","subscribers_count":"INTEGER","size":"INTEGER","language":"VARCHAR","created_at":"VARCHAR","pushed_at":"VARCHAR"}') END AS o
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' ELSE false END
),
s AS (
    SELECT o.full_name AS repo_name, o.stargazers_count AS stars, o.forks_count AS forks,
           o.open_issues_count AS open_issues, o.subscribers_count AS watchers,
           fetched_at AS snapshot_at, ingestion_date AS snapshot_date
    FROM doc
)
SELECT repo_name, stars, forks, open_issues, watchers, snapshot_at, snapshot_date
FROM s WHERE repo_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY snapshot_at DESC NULLS LAST, stars DESC NULLS LAST, forks DESC NULLS LAST) = 1
