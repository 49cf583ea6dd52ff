SELECT *,
    lag(report_date) OVER by_date AS previous_date,
    total_incidence - lag(total_incidence) OVER by_date AS change
FROM (
    SELECT region_code, report_date, arg_max(region_name, region_key) AS region_name,
        sum(cumulative_totals)::BIGINT AS total_incidence
    FROM fact_registrations JOIN dim_region USING (region_key)
    GROUP BY region_code, report_date
)
WINDOW by_date AS (PARTITION BY region_code ORDER BY report_date)
