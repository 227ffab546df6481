-- Period rows of a 548-day period ending 2025-08-31.
SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-03-01' AND DATE '2025-08-31'
