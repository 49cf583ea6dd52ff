-- uses: latest_site_facts
SELECT icd_description,
    coalesce(sum(cumulative_totals) FILTER (region_name = 'North East'), 0)::BIGINT
        AS north_east_incidence,
    coalesce(sum(cumulative_totals) FILTER (region_name = 'South West'), 0)::BIGINT
        AS south_west_incidence,
    abs(north_east_incidence - south_west_incidence) AS difference
FROM latest_site_facts
WHERE region_name IN ('North East', 'South West')
GROUP BY icd_description
