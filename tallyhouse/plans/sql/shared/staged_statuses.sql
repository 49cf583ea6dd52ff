SELECT *,
    CASE
        WHEN icd_code IS NULL OR icd_description IS NULL OR sex IS NULL OR region_label IS NULL
            OR registration_totals IS NULL OR report_date IS NULL THEN 'null_field'
        WHEN length(icd_code) > 50 OR length(icd_description) > 100
            OR length(sex) > 10 OR length(region_label) > 100 THEN 'too_long'
        WHEN contains(icd_code, '-') OR lower(rtrim(region_label, ' ')) = 'england' THEN 'excluded'
        WHEN length(icd_code) > 10 THEN 'long_code'
        WHEN length(rtrim(region_label, ' ')) < 10 THEN 'short_label'
        ELSE 'clean'
    END AS status
FROM staged_registrations
