SELECT * EXCLUDE (start_date, end_date)
FROM (SELECT * FROM fact_registrations QUALIFY report_date = max(report_date) OVER ())
JOIN dim_region USING (region_key)
WHERE end_date IS NULL AND start_date <= report_date
