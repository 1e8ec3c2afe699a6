-- The five largest contributors of the newest contributor fetch.
WITH pages AS (
    SELECT DISTINCT * FROM contributor_raw
),
items AS (
    SELECT fetched_at, unnest(CASE WHEN json_valid(raw_data) THEN json_transform(raw_data, '[{"login":"VARCHAR","contributions":"INTEGER"}]') END) AS e
    FROM pages
    WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) = 'ARRAY' ELSE false END
),
c AS (SELECT fetched_at, e.login AS login, e.contributions AS contributions FROM items)
SELECT login, contributions FROM c
WHERE fetched_at = (SELECT max(fetched_at) FROM c) AND login IS NOT NULL
ORDER BY contributions DESC NULLS LAST, login ASC, contributions ASC LIMIT 5
