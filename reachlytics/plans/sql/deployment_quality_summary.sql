-- Rows failing each named data-quality check.
WITH t AS (SELECT COUNT(*) AS n FROM deployments),
u AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM deployments)),
c AS (
  SELECT
    COUNT(*) FILTER (WHERE tactic_id IS NULL) AS missing_tactic_id,
    COUNT(*) FILTER (WHERE client_id IS NULL) AS missing_client_id,
    COUNT(*) FILTER (WHERE deployment_date IS NULL) AS missing_deployment_date,
    COUNT(*) FILTER (WHERE deployment_date < DATE '2000-01-01' OR deployment_date > CAST(loaded_at AS DATE)) AS date_out_of_range,
    COUNT(*) FILTER (WHERE (response_flag IS NOT NULL AND response_flag NOT IN (0, 1)) OR (conversion_flag IS NOT NULL AND conversion_flag NOT IN (0, 1))) AS bad_flag,
    COUNT(*) FILTER (WHERE response_flag IS NULL OR conversion_flag IS NULL) AS missing_flag,
    COUNT(*) FILTER (WHERE (response_flag = 1 AND response_date IS NULL) OR (response_flag = 0 AND response_date IS NOT NULL)) AS response_date_mismatch,
    COUNT(*) FILTER (WHERE (conversion_flag = 1 AND conversion_date IS NULL) OR (conversion_flag = 0 AND conversion_date IS NOT NULL)) AS conversion_date_mismatch,
    COUNT(*) FILTER (WHERE response_date < deployment_date OR conversion_date < deployment_date) AS event_before_contact,
    COUNT(*) FILTER (WHERE revenue < 0) AS negative_revenue,
    COUNT(*) FILTER (WHERE revenue IS NULL) AS missing_revenue
  FROM deployments
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST((SELECT n FROM t) AS BIGINT) AS total_rows FROM (
  UNPIVOT (SELECT c.*, (SELECT n FROM t) - (SELECT n FROM u) AS exact_repeat FROM c) ON COLUMNS(*) INTO NAME check_name VALUE failing_rows
)
