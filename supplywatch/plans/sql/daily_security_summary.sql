-- The day's summary row for quillstack/quill at 2025-06-01 06:00 UTC with the capped security score.
WITH pkg_pages AS (
    SELECT DISTINCT * FROM package_raw WHERE fetched_at = (SELECT max(fetched_at) FROM package_raw)
),
pkg AS (
    SELECT e.name AS name, e.description AS description, e.publisher.verified AS is_verified, e.downloads AS downloads,
           try_cast(e.created_at AS TIMESTAMPTZ) AS created_at, e._is_suspicious AS flagged
    FROM (SELECT unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data, '[{"id":"VARCHAR","name":"VARCHAR","description":"VARCHAR","publisher":{"verified":"BOOLEAN"},"downloads":"BIGINT","created_at":"VARCHAR","_is_suspicious":"BOOLEAN"}]') END) AS e
          FROM pkg_pages WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END)
),
pkg_scored AS (
    SELECT created_at, len(list_filter([
        CASE WHEN coalesce(regexp_matches(lower(name), 'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private|eth'), false)
               OR coalesce(regexp_matches(lower(description), 'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private'), false) THEN 1 END,
        CASE WHEN length(coalesce(description, '')) < 30 THEN 1 END,
        CASE WHEN is_verified = false AND downloads > 3000 THEN 1 END,
        CASE WHEN downloads > 500 AND date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-06-01') < 14 THEN 1 END,
        CASE WHEN flagged = true THEN 1 END], lambda x: x IS NOT NULL)) AS risk_score
    FROM pkg
),
pkg_stats AS (
    SELECT count(*) AS total_packages, count(*) FILTER (WHERE risk_score > 0) AS suspicious_packages,
           count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-05-25 00:00:00+00') AS new_packages_7d,
           coalesce(avg(risk_score), 0.0) AS avg_risk_score
    FROM pkg_scored
),
cve_doc AS (
    SELECT fetched_at, CASE WHEN json_valid(raw_data) THEN json_transform(raw_data, '{"startIndex":"INTEGER","vulnerabilities":[{"cve":{"id":"VARCHAR","published":"VARCHAR","lastModified":"VARCHAR","vulnStatus":"VARCHAR","descriptions":[{"lang":"VARCHAR","value":"VARCHAR"}],"metrics":{"cvssMetricV31":[{"cvssData":{"vectorString":"VARCHAR","baseScore":"DOUBLE","baseSeverity":"VARCHAR"}}],"cvssMetricV2":[{"cvssData":{"baseScore":"DOUBLE"}}]},"references":[{"url":"VARCHAR"}]}}]}') END AS d
    FROM (SELECT DISTINCT * FROM cve_raw)
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' ELSE false END
),
cve_items AS (
    SELECT fetched_at, coalesce(d.startIndex, 0) AS start_index, unnest(d.vulnerabilities) AS v,
           unnest(range(len(d.vulnerabilities))) AS pos
    FROM cve_doc WHERE d.vulnerabilities IS NOT NULL
),
cve_latest AS (
    SELECT v.cve.id AS cve_id,
           list_filter(v.cve.descriptions, lambda x: x.lang = 'en')[1].value AS description,
           coalesce(v.cve.metrics.cvssMetricV31[1].cvssData.baseScore, v.cve.metrics.cvssMetricV2[1].cvssData.baseScore) AS score,
           v.cve.metrics.cvssMetricV31[1].cvssData.baseSeverity AS v31_severity
    FROM cve_items
    QUALIFY row_number() OVER (PARTITION BY v.cve.id ORDER BY fetched_at DESC, start_index + pos DESC) = 1
),
cve_rated AS (
    SELECT *, coalesce(v31_severity, CASE WHEN score >= 9.0 THEN 'CRITICAL' WHEN score >= 7.0 THEN 'HIGH'
                                          WHEN score >= 4.0 THEN 'MEDIUM' WHEN score > 0 THEN 'LOW' ELSE 'UNKNOWN' END) AS severity
    FROM cve_latest
),
cve_stats AS (
    SELECT count(*) AS total_cves, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_cves,
           count(*) FILTER (WHERE severity = 'HIGH') AS high_cves,
           count(*) FILTER (WHERE contains(lower(description), 'agent') OR contains(lower(description), 'llm')
                                  OR contains(lower(description), 'ai') OR contains(lower(description), 'code')) AS relevant_cves,
           coalesce(max(score), 0.0) AS max_cvss_score
    FROM cve_rated
),
iss_rows AS (
    SELECT fetched_at, e.id AS issue_id, e.state AS state,
           array_to_string(string_split(rtrim(e.repository_url, '/'), '/')[-2:], '/') AS repo_name,
           try_cast(e.updated_at AS TIMESTAMPTZ) AS updated_at,
           CASE WHEN e.labels IS NULL THEN NULL
                WHEN list_has_any(list_transform(e.labels, lambda l: l.name), ['security', 'vulnerability', 'cve', 'bug', 'critical']) THEN true
                WHEN list_contains(list_transform(e.labels, lambda l: l.name IS NULL), true) THEN NULL
                ELSE false END AS is_security_related
    FROM (SELECT fetched_at, unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data, '[{"id":"BIGINT","number":"INTEGER","title":"VARCHAR","state":"VARCHAR","created_at":"VARCHAR","updated_at":"VARCHAR","closed_at":"VARCHAR","body":"VARCHAR","user":{"login":"VARCHAR"},"labels":[{"name":"VARCHAR"}],"pull_request":{"url":"VARCHAR"},"comments":"INTEGER","repository_url":"VARCHAR"}]') END) AS e
          FROM (SELECT DISTINCT * FROM issue_raw)
          WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END)
    WHERE e.id IS NOT NULL
),
iss_latest AS (
    SELECT * FROM iss_rows
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, updated_at DESC NULLS LAST) = 1
),
iss_stats AS (
    SELECT count(*) AS total_issues, count(*) FILTER (WHERE state = 'open') AS open_issues,
           count(*) FILTER (WHERE is_security_related) AS security_issues,
           count(*) FILTER (WHERE state = 'open' AND is_security_related) AS open_security_issues
    FROM iss_latest WHERE repo_name = 'quillstack/quill'
),
repo_row AS (
    SELECT o.stargazers_count AS repo_stars, o.forks_count AS repo_forks, o.open_issues_count AS repo_open_issues
    FROM (SELECT fetched_at, CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
                 '{"full_name":"VARCHAR","stargazers_count":"INTEGER","forks_count":"INTEGER","open_issues_count":"INTEGER"}') END AS o
          FROM (SELECT DISTINCT * FROM repo_raw)
          WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' ELSE false END)
    WHERE o.full_name = 'quillstack/quill'
    ORDER BY fetched_at DESC, o.stargazers_count DESC NULLS LAST LIMIT 1
)
SELECT DATE '2025-06-01' AS summary_date, r.repo_stars, r.repo_forks, r.repo_open_issues,
       i.total_issues, i.open_issues, i.security_issues, i.open_security_issues,
       p.total_packages, p.suspicious_packages, p.new_packages_7d, p.avg_risk_score,
       c.total_cves, c.critical_cves, c.high_cves, c.relevant_cves, c.max_cvss_score,
       CAST(floor(100 - least(20, 2 * c.critical_cves) - least(15, 0.5 * c.high_cves)
                  - least(10, p.suspicious_packages) - least(5, 0.5 * i.open_security_issues)) AS INTEGER) AS security_score,
       TIMESTAMPTZ '2025-06-01 06:00:00+00' AS computed_at
FROM pkg_stats p JOIN cve_stats c ON true JOIN iss_stats i ON true LEFT JOIN repo_row r ON true
