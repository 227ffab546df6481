-- Rows failing at least one row check, with the sorted names of the checks they fail.
WITH c AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN tactic_id IS NULL THEN 'missing_tactic_id' END,
    CASE WHEN client_id IS NULL THEN 'missing_client_id' END,
    CASE WHEN deployment_date IS NULL THEN 'missing_deployment_date' END,
    CASE WHEN deployment_date < DATE '2000-01-01' OR deployment_date > CAST(loaded_at AS DATE) THEN 'date_out_of_range' END,
    CASE WHEN (response_flag IS NOT NULL AND response_flag NOT IN (0, 1)) OR (conversion_flag IS NOT NULL AND conversion_flag NOT IN (0, 1)) THEN 'bad_flag' END,
    CASE WHEN response_flag IS NULL OR conversion_flag IS NULL THEN 'missing_flag' END,
    CASE WHEN (response_flag = 1 AND response_date IS NULL) OR (response_flag = 0 AND response_date IS NOT NULL) THEN 'response_date_mismatch' END,
    CASE WHEN (conversion_flag = 1 AND conversion_date IS NULL) OR (conversion_flag = 0 AND conversion_date IS NOT NULL) THEN 'conversion_date_mismatch' END,
    CASE WHEN response_date < deployment_date OR conversion_date < deployment_date THEN 'event_before_contact' END,
    CASE WHEN revenue < 0 THEN 'negative_revenue' END,
    CASE WHEN revenue IS NULL THEN 'missing_revenue' END
  ], lambda x: x IS NOT NULL)) AS failed_checks
  FROM deployments
)
SELECT * FROM c WHERE len(failed_checks) > 0
