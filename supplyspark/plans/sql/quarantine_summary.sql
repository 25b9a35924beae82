SELECT reason, CAST(count(*) AS BIGINT) AS rejects FROM silver_receipts_quarantine GROUP BY reason ORDER BY reason
