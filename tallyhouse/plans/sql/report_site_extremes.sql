-- uses: latest_site_facts
SELECT icd_description,
    count(*) AS region_count,
    first(region_name ORDER BY total DESC, region_name) AS top_region,
    max(total) AS top_total,
    first(region_name ORDER BY total, region_name) AS bottom_region,
    min(total) AS bottom_total,
    max(total) - min(total) AS difference
FROM (
    SELECT icd_description, region_name, sum(cumulative_totals)::BIGINT AS total
    FROM latest_site_facts
    GROUP BY ALL
)
GROUP BY icd_description
