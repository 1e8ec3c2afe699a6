-- Download readings whose change from the previous reading is more than three sample deviations from the package's mean change.
WITH readings AS (
    SELECT DISTINCT * FROM download_series
),
d AS (
    SELECT package_id, snapshot_date, observed_at, downloads,
           downloads - lag(downloads) OVER (PARTITION BY package_id ORDER BY snapshot_date, observed_at) AS download_delta
    FROM readings
),
s AS (
    SELECT *, avg(download_delta) OVER (PARTITION BY package_id) AS mean_delta,
           stddev_samp(download_delta) OVER (PARTITION BY package_id) AS std_delta
    FROM d
),
z AS (
    SELECT *, CASE WHEN std_delta IS NULL OR std_delta = 0 THEN 0.0
                   ELSE (download_delta - mean_delta) / std_delta END AS download_zscore
    FROM s
)
SELECT package_id, snapshot_date, observed_at, downloads, download_delta, mean_delta, std_delta, download_zscore,
       abs(download_zscore) > 3.0 AS is_download_anomaly
FROM z
