-- uses: latest_region_facts
SELECT region_name,
    coalesce(sum(cumulative_totals) FILTER (sex = 'Female'), 0)::BIGINT AS female_total,
    coalesce(sum(cumulative_totals) FILTER (sex = 'Male'), 0)::BIGINT AS male_total,
    sum(cumulative_totals)::BIGINT - female_total - male_total AS other_total,
    female_total + male_total AS combined_total,
    abs(female_total - male_total) AS sex_gap
FROM latest_region_facts LEFT JOIN dim_gender USING (gender_key)
GROUP BY region_name
