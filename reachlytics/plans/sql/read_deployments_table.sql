-- The stored contact log, unchanged.
SELECT tactic_id, client_id, campaign_id, campaign_name, deployment_date, channel, creative_id, segment, offer_type,
       response_flag, response_date, conversion_flag, conversion_date, revenue, loaded_at
FROM deployments
