WITH winners AS (
    SELECT * EXCLUDE (end_date) FROM dim_region
    QUALIFY region_key = max(region_key) OVER (PARTITION BY region_code, start_date)
), survivors AS (
    SELECT *, lead(start_date) OVER (PARTITION BY region_code ORDER BY start_date) AS end_date
    FROM (
        SELECT * FROM winners
        QUALIFY region_name IS DISTINCT FROM
            lag(region_name) OVER (PARTITION BY region_code ORDER BY start_date)
    )
)
SELECT v.region_key AS old_key, s.*,
    (SELECT count(*) FROM fact_registrations f WHERE f.region_key = v.region_key) AS fact_rows
FROM dim_region v
JOIN survivors s ON s.region_code = v.region_code
    AND s.start_date <= v.start_date AND coalesce(v.start_date < s.end_date, true)
