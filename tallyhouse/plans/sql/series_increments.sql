-- uses: staging_clean_view
SELECT *,
    lag(report_date) OVER by_date AS previous_date,
    running_total - lag(running_total) OVER by_date AS increment
FROM (
    SELECT split_part(source_file, '/', 1) AS feed, icd_code, sex, region_code, report_date,
        last(registration_totals ORDER BY arrived_at, registration_totals) AS running_total
    FROM staging_clean_view
    GROUP BY ALL
)
WINDOW by_date AS (PARTITION BY feed, icd_code, sex, region_code ORDER BY report_date)
