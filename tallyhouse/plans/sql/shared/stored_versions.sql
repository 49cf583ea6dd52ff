SELECT 'icd' AS dimension, icd_key AS version_key, icd_code AS code,
    icd_description AS member_text, start_date, end_date
FROM dim_icd
UNION ALL
SELECT 'region', region_key, region_code, region_name, start_date, end_date FROM dim_region
