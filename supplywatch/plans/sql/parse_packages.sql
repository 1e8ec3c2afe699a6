-- One typed row per package listed in a registry snapshot page (identical landed rows count once).
WITH pages AS (
    SELECT DISTINCT * FROM package_raw
),
items AS (
    SELECT fetched_at,
           unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '[{"id":"VARCHAR","name":"VARCHAR","description":"VARCHAR","version":"VARCHAR","publisher":{"id":"VARCHAR","name":"VARCHAR","verified":"BOOLEAN"},"downloads":"BIGINT","stars":"INTEGER","created_at":"VARCHAR","updated_at":"VARCHAR","license":"VARCHAR","repository":"VARCHAR","keywords":["VARCHAR"],"_is_suspicious":"BOOLEAN"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
)
SELECT fetched_at,
       e.id AS package_id, e.name AS name, e.description AS description, e.version AS version,
       e.publisher.id AS publisher_id, e.publisher.name AS publisher_name, e.publisher.verified AS is_verified,
       e.downloads AS downloads, e.stars AS stars, e.license AS license, e.repository AS repository_url,
       e.keywords AS keywords, e._is_suspicious AS source_flagged_suspicious,
       try_cast(e.created_at AS TIMESTAMPTZ) AS created_at,
       try_cast(e.updated_at AS TIMESTAMPTZ) AS updated_at
FROM items
