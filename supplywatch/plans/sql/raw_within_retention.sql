-- Raw issue rows whose ingestion day is within 365 days before 2025-06-01, repeats kept.
SELECT * FROM issue_raw WHERE try_cast(ingestion_date AS DATE) >= DATE '2024-06-01'
