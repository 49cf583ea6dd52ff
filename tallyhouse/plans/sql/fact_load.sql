-- uses: pending_rows
SELECT max(icd_key) AS icd_key, max(gender_key) AS gender_key, max(region_key) AS region_key,
    registration_totals AS cumulative_totals, report_date
FROM (SELECT *, row_number() OVER () AS line FROM pending_rows)
JOIN dim_icd i USING (icd_code)
JOIN dim_gender USING (sex)
JOIN dim_region r USING (region_code)
WHERE i.end_date IS NULL AND r.end_date IS NULL
GROUP BY line, registration_totals, report_date
