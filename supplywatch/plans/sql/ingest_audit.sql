-- Responses and summed record counts per source over the six landed raw tables, rows as stored.
WITH u AS (
    SELECT source, record_count FROM package_raw
    UNION ALL SELECT source, record_count FROM cve_raw
    UNION ALL SELECT source, record_count FROM repo_raw
    UNION ALL SELECT source, record_count FROM issue_raw
    UNION ALL SELECT source, record_count FROM release_raw
    UNION ALL SELECT source, record_count FROM contributor_raw
)
SELECT source, count(*) AS responses, CAST(sum(record_count) AS BIGINT) AS records FROM u GROUP BY source
