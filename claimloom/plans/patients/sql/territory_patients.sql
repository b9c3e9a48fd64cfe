-- uses: primary_provider, treatment_milestones
SELECT coalesce(territory_id, 'Unknown') AS territory_id, specialty, count(*) AS patients,
       count(*) FILTER (latest_claim_date >= DATE '2026-03-01') AS active_patients,
       min(latest_claim_date) AS oldest_claim_date, max(latest_claim_date) AS newest_claim_date,
       min(latest_tx_date) AS oldest_tx_date, max(latest_tx_date) AS newest_tx_date
FROM primary_provider
LEFT JOIN treatment_milestones USING (patient_id)
GROUP BY 1, 2
