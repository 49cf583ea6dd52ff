-- uses: staged_registrations, dim_history_rebuild
SELECT i.version_key AS icd_key, gender_key, r.version_key AS region_key,
    registration_totals AS cumulative_totals, report_date,
    icd_code, i.member_text AS icd_description, sex, region_code, r.member_text AS region_name
FROM staging_clean_view
JOIN (
    SELECT sex, row_number() OVER (ORDER BY min(report_date), sex) AS gender_key
    FROM staging_clean_view
    GROUP BY sex
) USING (sex)
JOIN dim_history_rebuild i ON i.dimension = 'icd' AND i.code = icd_code
JOIN dim_history_rebuild r ON r.dimension = 'region' AND r.code = region_code
WHERE i.start_date <= report_date AND coalesce(report_date < i.end_date, true)
    AND r.start_date <= report_date AND coalesce(report_date < r.end_date, true)
