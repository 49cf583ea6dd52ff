-- uses: merged_versions
SELECT version_key AS region_key, code AS region_code, member_text AS region_name,
    start_date, end_date
FROM merged_versions
WHERE dimension = 'region'
