-- uses: latest_site_facts
SELECT icd_code, icd_description, sex,
    sum(cumulative_totals)::BIGINT AS england,
    (sum(cumulative_totals) FILTER (region_name = 'London'))::BIGINT AS london,
    (sum(cumulative_totals) FILTER (region_name = 'North East'))::BIGINT AS north_east,
    (sum(cumulative_totals) FILTER (region_name = 'South West'))::BIGINT AS south_west,
    (sum(cumulative_totals) FILTER (
        region_name NOT IN ('London', 'North East', 'South West')
    ))::BIGINT AS other_regions
FROM latest_site_facts JOIN dim_gender USING (gender_key)
GROUP BY icd_code, icd_description, sex
