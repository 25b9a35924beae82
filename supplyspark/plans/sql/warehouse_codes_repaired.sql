SELECT upper(trim(warehouse, ' ')) AS warehouse_code,
       CAST(count(*) FILTER (WHERE warehouse IS NOT NULL AND warehouse <> upper(trim(warehouse, ' '))) AS BIGINT) AS repaired,
       CAST(count(*) AS BIGINT) AS accepted
FROM classified_receipts WHERE reason IS NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE warehouse IS NOT NULL AND warehouse <> upper(trim(warehouse, ' '))) > 0
