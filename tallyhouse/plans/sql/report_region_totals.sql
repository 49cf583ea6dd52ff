-- uses: latest_region_facts
SELECT region_name, sum(cumulative_totals)::BIGINT AS total_incidence
FROM latest_region_facts
GROUP BY region_name
