-- uses: staging_clean_view
WITH seen AS (
    SELECT region_code, report_date, region_name, 1 AS priority
    FROM staging_clean_view
    WHERE report_date <= (SELECT max(report_date) FROM fact_registrations)
    UNION
    SELECT region_code, report_date, region_name, 2
    FROM fact_registrations JOIN dim_region USING (region_key)
), days AS (
    SELECT region_code, report_date,
        first(region_name ORDER BY priority, region_name) AS region_name
    FROM seen
    GROUP BY region_code, report_date
), changes AS (
    SELECT region_code, region_name, report_date AS start_date FROM days
    QUALIFY region_name IS DISTINCT FROM
        lag(region_name) OVER (PARTITION BY region_code ORDER BY report_date)
), matched AS (
    SELECT region_code, region_name, start_date, max(region_key) AS old_key
    FROM changes LEFT JOIN dim_region USING (region_code, region_name, start_date)
    GROUP BY ALL
)
SELECT
    coalesce(old_key, (SELECT coalesce(max(region_key), 0) FROM dim_region)
        + row_number() OVER (PARTITION BY old_key IS NULL ORDER BY start_date, region_code)
    ) AS region_key,
    region_code, region_name, start_date,
    lead(start_date) OVER (PARTITION BY region_code ORDER BY start_date) AS end_date,
    old_key IS NULL AS is_new
FROM matched
