SELECT touchpoint_id, customer_id, channel,
       coalesce(sum(share) FILTER (attribution_model = 'First Touch'), 0) AS first_share,
       coalesce(sum(share) FILTER (attribution_model = 'Last Touch'), 0) AS last_share,
       sum(share) FILTER (attribution_model = 'Linear') AS linear_share,
       sum(share) FILTER (attribution_model = 'Time Decay') AS decay_share
FROM model_shares JOIN customers USING (customer_id)
GROUP BY ALL
