-- uses: staged_statuses
SELECT source_file, arrived_at, icd_code, icd_description,
    replace(replace(lower(sex), 'females', 'Female'), 'males', 'Male') AS sex,
    trim(right(label, 9), ' ') AS region_code,
    trim(left(label, -9), ' ') AS region_name,
    registration_totals, report_date
FROM (SELECT *, rtrim(region_label, ' ') AS label FROM staged_statuses WHERE status = 'clean')
