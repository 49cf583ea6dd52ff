-- uses: series_increments
SELECT feed, icd_code, sex, region_code,
    count(*) AS point_count,
    max(report_date) AS last_date,
    regr_slope(running_total, x) AS daily_rate,
    regr_intercept(running_total, x) AS forecast_total
FROM (
    SELECT *,
        report_date - max(report_date) OVER (PARTITION BY feed, icd_code, sex, region_code) - 7 AS x
    FROM series_increments
)
GROUP BY feed, icd_code, sex, region_code
HAVING count(*) >= 3
