-- uses: latest_region_facts
SELECT * EXCLUDE (start_date, end_date)
FROM latest_region_facts JOIN dim_icd USING (icd_key)
WHERE end_date IS NULL AND start_date <= report_date
