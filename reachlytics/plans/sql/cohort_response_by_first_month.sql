-- Cohorts by month of first contact: active and responding clients per later month.
WITH p AS (SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'),
cm AS (SELECT client_id, date_trunc('month', deployment_date) AS m, bool_or(response_flag = 1) AS resp FROM p WHERE client_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT client_id, MIN(m) AS cohort FROM cm GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS size FROM f GROUP BY 1)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', f.cohort, cm.m) AS INTEGER) AS months_since,
  CAST(ANY_VALUE(s.size) AS BIGINT) AS cohort_size, CAST(COUNT(*) AS BIGINT) AS active_clients,
  CAST(COUNT(*) FILTER (WHERE cm.resp) AS BIGINT) AS responding_clients
FROM cm JOIN f USING (client_id) JOIN s ON s.cohort = f.cohort GROUP BY 1, 2
