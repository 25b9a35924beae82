SELECT upper(trim(warehouse, ' ')) AS warehouse_code,
       CAST(year(t_ts) * 100 + month(t_ts) AS INTEGER) AS year_month,
       CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(*) FILTER (WHERE (year(_ingested_at) * 12 + month(_ingested_at)) - (year(t_ts) * 12 + month(t_ts)) >= 2) AS BIGINT) AS late_receipts,
       CAST(max(CAST(_ingested_at AS DATE) - CAST(t_ts AS DATE)) AS INTEGER) AS max_ingest_lag_days
FROM classified_receipts WHERE reason IS NULL GROUP BY 1, 2
