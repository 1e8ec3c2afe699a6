-- One row per listed login and contributor fetch (identical landed rows count once).
WITH pages AS (
    SELECT DISTINCT * FROM contributor_raw
),
items AS (
    SELECT fetched_at, unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data, '[{"login":"VARCHAR","contributions":"INTEGER"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
)
SELECT fetched_at, e.login AS login, e.contributions AS contributions FROM items
