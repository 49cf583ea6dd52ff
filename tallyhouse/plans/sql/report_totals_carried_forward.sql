WITH cells AS (
    SELECT region_code, report_date, sum(cumulative_totals) AS total,
        report_date < (SELECT max(report_date) FROM fact_registrations) AS is_stale
    FROM fact_registrations JOIN dim_icd USING (icd_key) JOIN dim_region USING (region_key)
    GROUP BY icd_code, gender_key, region_code, report_date
    QUALIFY report_date = max(report_date) OVER (PARTITION BY icd_code, gender_key, region_code)
)
SELECT region_code,
    sum(total)::BIGINT AS carried_total,
    count(*) AS cell_count,
    count(*) FILTER (is_stale) AS stale_cells,
    coalesce(sum(total) FILTER (is_stale), 0)::BIGINT AS stale_total,
    min(report_date) AS oldest_date
FROM cells
GROUP BY region_code
