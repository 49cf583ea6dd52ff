-- uses: merged_versions
SELECT version_key AS icd_key, code AS icd_code, member_text AS icd_description,
    start_date, end_date
FROM merged_versions
WHERE dimension = 'icd'
