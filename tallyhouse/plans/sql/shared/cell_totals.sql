-- uses: last_copy_rows
SELECT 'loaded' AS origin, report_date, icd_code, sex, region_code,
    sum(cumulative_totals)::BIGINT AS total
FROM fact_registrations
JOIN dim_icd USING (icd_key)
JOIN dim_gender USING (gender_key)
JOIN dim_region USING (region_key)
GROUP BY ALL
UNION ALL
SELECT 'staged', report_date, icd_code, sex, region_code, sum(registration_totals)::BIGINT
FROM last_copy_rows
GROUP BY ALL
