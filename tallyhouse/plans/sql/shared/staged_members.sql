-- uses: staging_clean_view
SELECT 'icd' AS dimension, icd_code AS code, icd_description AS member_text, *
FROM staging_clean_view
UNION ALL SELECT 'region', region_code, region_name, * FROM staging_clean_view
