-- uses: staging_clean_view
SELECT max(icd_key) AS icd_key, max(gender_key) AS gender_key, max(region_key) AS region_key,
    registration_totals AS cumulative_totals, report_date, source_file, arrived_at
FROM (SELECT *, row_number() OVER () AS line FROM staging_clean_view)
JOIN dim_icd i USING (icd_code)
JOIN dim_gender USING (sex)
JOIN dim_region r USING (region_code)
WHERE i.start_date <= report_date AND coalesce(report_date < i.end_date, true)
    AND r.start_date <= report_date AND coalesce(report_date < r.end_date, true)
GROUP BY line, registration_totals, report_date, source_file, arrived_at
