-- Rows per month of the period written to the month-partitioned table.
SELECT strftime(deployment_date, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS rows
FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31' GROUP BY 1
