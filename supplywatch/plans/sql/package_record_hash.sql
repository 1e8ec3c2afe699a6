-- MD5 fingerprint over the tracked fields of each distinct record of the newest registry snapshot.
WITH pages AS (
    SELECT DISTINCT * FROM package_raw
    WHERE fetched_at = (SELECT max(fetched_at) FROM package_raw)
),
items AS (
    SELECT unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data,
               '[{"id":"VARCHAR","description":"VARCHAR","version":"VARCHAR","publisher":{"id":"VARCHAR","verified":"BOOLEAN"}}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
),
p AS (
    SELECT DISTINCT e.id AS package_id, e.description AS description, e.publisher.id AS publisher_id,
           e.publisher.verified AS is_verified, e.version AS version
    FROM items
)
SELECT package_id, description, publisher_id, is_verified, version,
       md5(coalesce(description, '') || '||' || coalesce(publisher_id, '') || '||'
           || CASE WHEN is_verified IS NULL THEN '' WHEN is_verified THEN 'true||' ELSE 'false||' END
           || coalesce(version, '')) AS record_hash
FROM p
