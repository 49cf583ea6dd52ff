-- uses: latest_site_facts
SELECT *,
    (sum(observed) OVER (PARTITION BY region_name))::DOUBLE
        * sum(observed) OVER (PARTITION BY icd_description)
        / nullif(sum(observed) OVER (), 0) AS expected,
    observed / nullif(expected, 0) AS ratio
FROM (
    SELECT region_name, icd_description, sum(cumulative_totals)::BIGINT AS observed
    FROM latest_site_facts
    GROUP BY ALL
)
