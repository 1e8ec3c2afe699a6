-- The newest registry snapshot under the three suspicious-pattern rules.
WITH pages AS (
    SELECT DISTINCT * FROM package_raw
    WHERE fetched_at = (SELECT max(fetched_at) FROM package_raw)
),
items AS (
    SELECT unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '[{"id":"VARCHAR","name":"VARCHAR","description":"VARCHAR","downloads":"BIGINT","created_at":"VARCHAR"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
),
p AS (
    SELECT e.id AS package_id, e.name AS name, e.description AS description, e.downloads AS downloads,
           try_cast(e.created_at AS TIMESTAMPTZ) AS created_at
    FROM items
),
f AS (
    SELECT *,
        list_filter([
            CASE WHEN coalesce(regexp_matches(lower(name), 'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private.?key'), false)
                   OR coalesce(regexp_matches(lower(description), 'crypto|wallet|bitcoin|ethereum|seed|mnemonic|private.?key'), false)
                 THEN 'CRYPTO_KEYWORDS' END,
            CASE WHEN description IS NOT NULL
                  AND (regexp_matches(lower(description), 'test|example|placeholder|todo|lorem ipsum') OR length(description) < 20)
                 THEN 'SUSPICIOUS_DESCRIPTION' END,
            CASE WHEN downloads > 1000
                  AND date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-06-01') < 7
                 THEN 'RAPID_DOWNLOADS' END
        ], lambda x: x IS NOT NULL) AS risk_flags
    FROM p
)
SELECT package_id, name, description, downloads, created_at, risk_flags, CAST(len(risk_flags) AS INTEGER) AS risk_score
FROM f
