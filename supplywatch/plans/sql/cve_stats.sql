-- Total, critical, high and relevant CVEs and the highest score, over the CVE details table.
WITH pages AS (
    SELECT DISTINCT * FROM cve_raw
),
doc AS (
    SELECT fetched_at,
           CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '{"startIndex":"INTEGER","vulnerabilities":[{"cve":{"id":"VARCHAR","published":"VARCHAR","lastModified":"VARCHAR","vulnStatus":"VARCHAR","descriptions":[{"lang":"VARCHAR","value":"VARCHAR"}],"metrics":{"cvssMetricV31":[{"cvssData":{"vectorString":"VARCHAR","baseScore":"DOUBLE","baseSeverity":"VARCHAR"}}],"cvssMetricV2":[{"cvssData":{"baseScore":"DOUBLE"}}]},"references":[{"url":"VARCHAR"}]}}]}') END AS d
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'OBJECT' ELSE false END
),
items AS (
    SELECT fetched_at, coalesce(d.startIndex, 0) AS start_index,
           unnest(d.vulnerabilities) AS v, unnest(range(len(d.vulnerabilities))) AS pos
    FROM doc
    WHERE d.vulnerabilities IS NOT NULL
),
fetches AS (
SELECT fetched_at,
       CAST(start_index + pos AS INTEGER) AS entry_index,
       v.cve.id AS cve_id,
       list_filter(v.cve.descriptions, lambda x: x.lang = 'en')[1].value AS description,
       v.cve.vulnStatus AS status,
       try_cast(v.cve.published AS TIMESTAMPTZ) AS published_date,
       try_cast(v.cve.lastModified AS TIMESTAMPTZ) AS last_modified,
       v.cve.metrics.cvssMetricV31[1].cvssData.baseScore AS v31_score,
       v.cve.metrics.cvssMetricV31[1].cvssData.baseSeverity AS v31_severity,
       v.cve.metrics.cvssMetricV31[1].cvssData.vectorString AS cvss_v3_vector,
       v.cve.metrics.cvssMetricV2[1].cvssData.baseScore AS v2_score,
       list_transform(v.cve."references", lambda r: r.url) AS reference_urls
FROM items
)
, details AS (
    SELECT cve_id, description, published_date,
           coalesce(v31_score, v2_score) AS cvss_score,
           coalesce(v31_severity, CASE WHEN coalesce(v31_score, v2_score) >= 9.0 THEN 'CRITICAL'
                                       WHEN coalesce(v31_score, v2_score) >= 7.0 THEN 'HIGH'
                                       WHEN coalesce(v31_score, v2_score) >= 4.0 THEN 'MEDIUM'
                                       WHEN coalesce(v31_score, v2_score) > 0 THEN 'LOW'
                                       ELSE 'UNKNOWN' END) AS severity,
           contains(lower(description), 'agent') OR contains(lower(description), 'llm')
             OR contains(lower(description), 'ai') OR contains(lower(description), 'code') AS is_relevant
    FROM fetches
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY fetched_at DESC, entry_index DESC) = 1
)
SELECT count(*) AS total_cves,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_cves,
       count(*) FILTER (WHERE severity = 'HIGH') AS high_cves,
       count(*) FILTER (WHERE is_relevant) AS relevant_cves,
       coalesce(max(cvss_score), 0.0) AS max_cvss_score
FROM details
