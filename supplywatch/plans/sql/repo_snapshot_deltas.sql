-- Star and fork change of each repository snapshot since the same repository's previous snapshot.
WITH pages AS (
    SELECT DISTINCT * FROM repo_raw
),
doc AS (
    SELECT fetched_at,
           CASE WHEN json_valid(raw_data) THEN json_transform(raw_data, '{"full_name":"VARCHAR","stargazers_count":"INTEGER","forks_count":"INTEGER"}') END AS o
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' ELSE false END
),
s AS (
    SELECT o.full_name AS repo_name, fetched_at AS snapshot_at, o.stargazers_count AS stars, o.forks_count AS forks
    FROM doc
)
SELECT repo_name, snapshot_at, stars, forks,
       CAST(stars - coalesce(lag(stars) OVER w, stars) AS INTEGER) AS stars_delta,
       CAST(forks - coalesce(lag(forks) OVER w, forks) AS INTEGER) AS forks_delta
FROM s
WINDOW w AS (PARTITION BY repo_name ORDER BY snapshot_at, stars, forks)
