-- Profile of the packages table: totals, suspicious and verified shares, risk and downloads.
WITH pages AS (
    SELECT DISTINCT * FROM package_raw
    WHERE fetched_at = (SELECT max(fetched_at) FROM package_raw)
),
items AS (
    SELECT unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '[{"id":"VARCHAR","name":"VARCHAR","description":"VARCHAR","publisher":{"id":"VARCHAR","name":"VARCHAR","verified":"BOOLEAN"},"downloads":"BIGINT","created_at":"VARCHAR","_is_suspicious":"BOOLEAN"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
),
p AS (
    SELECT e.id AS package_id, e.name AS name, e.description AS description, e.publisher.id AS publisher_id,
           e.publisher.name AS publisher_name, e.publisher.verified AS is_verified,
           e.downloads AS downloads, try_cast(e.created_at AS TIMESTAMPTZ) AS created_at,
           e._is_suspicious AS flagged
    FROM items
),
f AS (
    SELECT *,
        list_filter([
            CASE WHEN coalesce(regexp_matches(lower(name), 'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private|eth'), false)
                   OR coalesce(regexp_matches(lower(description), 'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private'), false)
                 THEN 'CRYPTO_KEYWORDS' END,
            CASE WHEN length(coalesce(description, '')) < 30 THEN 'SHORT_DESCRIPTION' END,
            CASE WHEN is_verified = false AND downloads > 3000 THEN 'UNVERIFIED_HIGH_DOWNLOADS' END,
            CASE WHEN downloads > 500
                  AND date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-06-01') < 14
                 THEN 'NEW_WITH_HIGH_DOWNLOADS' END,
            CASE WHEN flagged = true THEN 'SOURCE_FLAGGED' END
        ], lambda x: x IS NOT NULL) AS risk_flags
    FROM p
),
pk AS (
    SELECT *, CAST(len(risk_flags) AS INTEGER) AS risk_score, len(risk_flags) > 0 AS is_suspicious,
           CAST(date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-06-01') AS INTEGER) AS days_since_creation
    FROM f
),
scored AS (
    SELECT *, CASE WHEN days_since_creation > 0 THEN CAST(downloads AS DOUBLE) / days_since_creation
                   ELSE CAST(downloads AS DOUBLE) END AS downloads_per_day
    FROM pk
)
SELECT count(*) AS total_packages,
       count(*) FILTER (WHERE is_suspicious) AS suspicious_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_suspicious)) / count(*) END AS suspicious_share,
       count(*) FILTER (WHERE is_verified) AS verified_count,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_verified)) / count(*) END AS verified_share,
       avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score,
       CAST(sum(downloads) AS BIGINT) AS total_downloads
FROM pk
