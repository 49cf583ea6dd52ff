-- uses: stored_versions
WITH versions AS (
    SELECT *, (SELECT max(report_date) FROM fact_registrations) AS undone FROM stored_versions
), kept AS (
    SELECT * FROM fact_registrations
    WHERE report_date < (SELECT max(report_date) FROM fact_registrations)
), usage AS (
    SELECT 'icd' AS dimension, icd_key AS version_key, count(*) AS n FROM kept GROUP BY icd_key
    UNION ALL SELECT 'region', region_key, count(*) FROM kept GROUP BY region_key
)
SELECT dimension, version_key, code, member_text, start_date,
    nullif(v.end_date, undone) AS end_date,
    coalesce(v.end_date = undone, false) AS reopened,
    coalesce(n, 0) AS fact_rows
FROM versions v LEFT JOIN usage USING (dimension, version_key)
WHERE start_date IS DISTINCT FROM undone
