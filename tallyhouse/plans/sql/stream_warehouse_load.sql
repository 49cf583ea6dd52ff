-- uses: dim_history_rebuild
SELECT report_date, icd_code, i.member_text AS icd_description, i.start_date AS icd_start_date,
    sex, region_code, r.member_text AS region_name, r.start_date AS region_start_date,
    registration_totals AS cumulative_totals
FROM staging_clean_view
JOIN dim_history_rebuild i ON i.dimension = 'icd' AND i.code = icd_code
JOIN dim_history_rebuild r ON r.dimension = 'region' AND r.code = region_code
WHERE i.start_date <= report_date AND coalesce(report_date < i.end_date, true)
    AND r.start_date <= report_date AND coalesce(report_date < r.end_date, true)
