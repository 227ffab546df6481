-- Period rows: deployment_date from as_of minus 18 months (2024-02-29) to as_of (2025-08-31).
SELECT * FROM deployments WHERE deployment_date BETWEEN DATE '2024-02-29' AND DATE '2025-08-31'
