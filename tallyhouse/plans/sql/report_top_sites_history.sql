SELECT report_date,
    row_number() OVER (
        PARTITION BY report_date ORDER BY sum(cumulative_totals) DESC, icd_description
    )::INT AS position,
    icd_description, sum(cumulative_totals)::BIGINT AS total_incidence
FROM fact_registrations
JOIN dim_icd i USING (icd_key)
JOIN dim_gender USING (gender_key)
JOIN dim_region r USING (region_key)
WHERE region_name = 'London' AND sex = 'Female'
    AND i.start_date <= report_date AND coalesce(report_date < i.end_date, true)
    AND r.start_date <= report_date AND coalesce(report_date < r.end_date, true)
GROUP BY report_date, icd_description
QUALIFY position <= 3
