-- uses: staged_statuses
SELECT source_file, arrived_at,
    count(*) AS rows_read,
    count(*) FILTER (status NOT IN ('clean', 'excluded')) AS rows_rejected,
    count(*) FILTER (status = 'excluded') AS rows_excluded,
    count(*) FILTER (status = 'clean') AS rows_clean,
    count(*) - count(DISTINCT (
        icd_code, icd_description, sex, region_label, registration_totals, report_date
    )) AS rows_repeated,
    coalesce(sum(registration_totals) FILTER (status = 'clean'), 0)::BIGINT AS clean_total
FROM staged_statuses
GROUP BY source_file, arrived_at
