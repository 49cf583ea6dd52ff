SELECT date_trunc('hour', arrived_at) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (
        icd_code IS NULL OR icd_description IS NULL OR sex IS NULL OR region_label IS NULL
        OR registration_totals IS NULL OR report_date IS NULL
    ) AS null_rows,
    count(*) FILTER (arrived_at::DATE - report_date > 1) AS late_rows,
    min(report_date) AS oldest_date
FROM staged_registrations
GROUP BY 1
