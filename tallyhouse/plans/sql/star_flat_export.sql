SELECT report_date, i.icd_code, i.icd_description,
    (SELECT arg_max(icd_description, icd_key) FROM dim_icd o
     WHERE o.icd_code = i.icd_code AND o.end_date IS NULL) AS current_description,
    sex, r.region_code, r.region_name,
    (SELECT arg_max(region_name, region_key) FROM dim_region o
     WHERE o.region_code = r.region_code AND o.end_date IS NULL) AS current_region_name,
    cumulative_totals
FROM fact_registrations
LEFT JOIN dim_icd i USING (icd_key)
LEFT JOIN dim_gender USING (gender_key)
LEFT JOIN dim_region r USING (region_key)
