-- The newest registry snapshot under the four refresh-profile rules.
WITH pages AS (
    SELECT DISTINCT * FROM package_raw
    WHERE fetched_at = (SELECT max(fetched_at) FROM package_raw)
),
items AS (
    SELECT unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '[{"id":"VARCHAR","name":"VARCHAR","description":"VARCHAR","publisher":{"verified":"BOOLEAN"},"downloads":"BIGINT","_is_suspicious":"BOOLEAN"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
),
p AS (
    SELECT e.id AS package_id, e.name AS name, e.description AS description, e.publisher.verified AS is_verified,
           e.downloads AS downloads, e._is_suspicious AS flagged
    FROM items
),
f AS (
    SELECT *,
        list_filter([
            CASE WHEN coalesce(regexp_matches(lower(name), 'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private'), false)
                   OR coalesce(regexp_matches(lower(description), 'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private'), false)
                 THEN 'CRYPTO_KEYWORDS' END,
            CASE WHEN length(coalesce(description, '')) < 30 THEN 'SHORT_DESCRIPTION' END,
            CASE WHEN is_verified = false AND downloads > 3000 THEN 'UNVERIFIED_HIGH_DOWNLOADS' END,
            CASE WHEN flagged = true THEN 'SOURCE_FLAGGED' END
        ], lambda x: x IS NOT NULL) AS risk_flags
    FROM p
)
SELECT package_id, name, description, is_verified, downloads, risk_flags,
       CAST(len(risk_flags) AS INTEGER) AS risk_score, len(risk_flags) > 0 AS is_suspicious
FROM f
