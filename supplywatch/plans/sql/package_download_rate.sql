-- Age in days and downloads per day of each package of the newest registry snapshot.
WITH pages AS (
    SELECT DISTINCT * FROM package_raw
    WHERE fetched_at = (SELECT max(fetched_at) FROM package_raw)
),
items AS (
    SELECT unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data, '[{"id":"VARCHAR","downloads":"BIGINT","created_at":"VARCHAR"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
),
p AS (
    SELECT e.id AS package_id, e.downloads AS downloads, try_cast(e.created_at AS TIMESTAMPTZ) AS created_at
    FROM items
),
a AS (
    SELECT *, CAST(date_diff('day', CAST(timezone('UTC', created_at) AS DATE), DATE '2025-06-01') AS INTEGER) AS days_since_creation
    FROM p
)
SELECT package_id, downloads, created_at, days_since_creation,
       CASE WHEN days_since_creation > 0 THEN CAST(downloads AS DOUBLE) / days_since_creation
            ELSE CAST(downloads AS DOUBLE) END AS downloads_per_day
FROM a
