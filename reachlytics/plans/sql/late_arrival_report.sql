-- Per contact month: rows, rows loaded more than 7 days late, and the spread of load delays.
SELECT strftime(deployment_date, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE datediff('day', deployment_date, CAST(loaded_at AS DATE)) > 7) AS BIGINT) AS late_rows,
  CAST(MAX(datediff('day', deployment_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days,
  CAST(MIN(datediff('day', deployment_date, CAST(loaded_at AS DATE))) AS INTEGER) AS min_delay_days
FROM deployments WHERE deployment_date IS NOT NULL GROUP BY 1
