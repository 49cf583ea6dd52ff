SELECT report_date,
    count(*) AS fact_rows,
    count(*) - count(i.icd_key) AS orphan_icd,
    count(*) - count(g.gender_key) AS orphan_gender,
    count(*) - count(r.region_key) AS orphan_region,
    count(*) FILTER (i.start_date > report_date OR i.end_date <= report_date) AS outside_icd,
    count(*) FILTER (r.start_date > report_date OR r.end_date <= report_date) AS outside_region,
    count(*) - count(DISTINCT (f.icd_key, f.gender_key, f.region_key, cumulative_totals))
        AS repeated_rows
FROM fact_registrations f
LEFT JOIN dim_icd i ON i.icd_key = f.icd_key
LEFT JOIN dim_gender g ON g.gender_key = f.gender_key
LEFT JOIN dim_region r ON r.region_key = f.region_key
GROUP BY report_date
