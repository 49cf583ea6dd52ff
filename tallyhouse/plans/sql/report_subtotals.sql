-- uses: latest_site_facts
SELECT region_name, chapter, sex,
    sum(cumulative_totals)::BIGINT AS total_incidence,
    count(*) AS fact_count
FROM (SELECT *, left(icd_code, 1) AS chapter FROM latest_site_facts)
JOIN dim_gender USING (gender_key)
GROUP BY CUBE (region_name, chapter, sex)
HAVING count(*) > 0
