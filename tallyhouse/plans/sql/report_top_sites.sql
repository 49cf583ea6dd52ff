-- uses: report_top_sites_by_region
SELECT icd_description, total_incidence
FROM report_top_sites_by_region
WHERE region_name = 'London' AND sex = 'Female'
