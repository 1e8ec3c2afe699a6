-- Days to close for issues with a close time; days open at 2025-06-01 for open issues.
WITH pages AS (
    SELECT DISTINCT * FROM issue_raw
),
items AS (
    SELECT fetched_at,
           unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '[{"id":"BIGINT","number":"INTEGER","title":"VARCHAR","state":"VARCHAR","created_at":"VARCHAR","updated_at":"VARCHAR","closed_at":"VARCHAR","body":"VARCHAR","user":{"login":"VARCHAR"},"labels":[{"name":"VARCHAR"}],"pull_request":{"url":"VARCHAR"},"comments":"INTEGER","repository_url":"VARCHAR"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
),
rows AS (
    SELECT fetched_at, e.id AS issue_id,
           CASE WHEN e.repository_url IS NOT NULL THEN
               array_to_string(string_split(rtrim(e.repository_url, '/'), '/')[-2:], '/') END AS repo_name,
           e.number AS issue_number, e.title AS title, e.state AS state, e.body AS body,
           e.user.login AS author, e.comments AS comment_count,
           try_cast(e.created_at AS TIMESTAMPTZ) AS created_at,
           try_cast(e.updated_at AS TIMESTAMPTZ) AS updated_at,
           try_cast(e.closed_at AS TIMESTAMPTZ) AS closed_at,
           list_transform(e.labels, lambda l: l.name) AS labels,
           e.pull_request.url IS NOT NULL AS is_pull_request
    FROM items
    WHERE e.id IS NOT NULL
),
issues AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, updated_at DESC NULLS LAST) = 1
),
tagged AS (
    SELECT *,
           CASE WHEN labels IS NULL THEN NULL
                WHEN list_has_any(labels, ['security', 'vulnerability', 'cve', 'bug', 'critical']) THEN true
                WHEN list_contains(list_transform(labels, lambda x: x IS NULL), true) THEN NULL
                ELSE false END AS is_security_related
    FROM issues
)
SELECT issue_id,
       CASE WHEN closed_at IS NOT NULL THEN CAST(date_diff('day', CAST(timezone('UTC', created_at) AS DATE), CAST(timezone('UTC', closed_at) AS DATE)) AS INTEGER) END AS days_to_close,
       CASE WHEN state = 'open' THEN CAST(date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-06-01') AS INTEGER) END AS days_open
FROM issues
