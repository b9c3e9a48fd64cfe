SELECT max_medical_date, max_pharmacy_date,
       last_day(least(max_medical_date, max_pharmacy_date) - INTERVAL 1 MONTH) AS cutoff, last_delivery
FROM (SELECT max(service_date) AS max_medical_date, max(ingestion_date) AS last_delivery FROM medical_events),
     (SELECT max(fill_date) AS max_pharmacy_date FROM pharmacy_events)
