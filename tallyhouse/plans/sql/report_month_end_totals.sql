WITH snapshots AS (
    SELECT date_trunc('month', report_date)::DATE AS month_start, max(report_date) AS day,
        row_number() OVER (ORDER BY max(report_date)) AS n
    FROM fact_registrations
    GROUP BY 1
), totals AS (
    SELECT month_start, icd_code, report_date, n,
        arg_max(icd_description, icd_key) AS icd_description,
        sum(cumulative_totals)::BIGINT AS total_incidence
    FROM fact_registrations JOIN dim_icd USING (icd_key) JOIN snapshots ON day = report_date
    WHERE start_date <= report_date AND coalesce(report_date < end_date, true)
    GROUP BY month_start, icd_code, report_date, n
)
SELECT t.* EXCLUDE (n), t.total_incidence - earlier.total_incidence AS new_registrations
FROM totals t LEFT JOIN totals earlier ON earlier.icd_code = t.icd_code AND earlier.n = t.n - 1
