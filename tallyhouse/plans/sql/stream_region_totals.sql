-- uses: staging_clean_view
SELECT region_code, min(region_name) AS region_name, report_date,
    sum(registration_totals)::BIGINT AS total_incidence,
    count(*) AS row_count
FROM staging_clean_view
GROUP BY region_code, report_date
QUALIFY report_date = max(report_date) OVER (PARTITION BY region_code)
