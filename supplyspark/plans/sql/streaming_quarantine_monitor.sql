SELECT _source_file, reason, CAST(count(*) AS BIGINT) AS rejects
FROM classified_receipts WHERE reason IS NOT NULL GROUP BY _source_file, reason
