-- The distinct rows of the newest registry fetch, as stored.
SELECT DISTINCT * FROM package_raw WHERE fetched_at = (SELECT max(fetched_at) FROM package_raw)
