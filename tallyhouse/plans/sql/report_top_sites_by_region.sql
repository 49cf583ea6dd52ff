-- uses: latest_site_facts
SELECT region_name, sex,
    row_number() OVER (
        PARTITION BY region_name, sex ORDER BY sum(cumulative_totals) DESC, icd_description
    )::INT AS position,
    icd_description, sum(cumulative_totals)::BIGINT AS total_incidence
FROM latest_site_facts JOIN dim_gender USING (gender_key)
GROUP BY region_name, sex, icd_description
QUALIFY position <= 3
