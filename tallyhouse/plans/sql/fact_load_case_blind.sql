-- uses: pending_rows, stored_versions
WITH members AS (
    SELECT dimension, code, max(version_key) AS version_key
    FROM stored_versions WHERE end_date IS NULL GROUP BY ALL
    UNION ALL SELECT 'gender', sex, max(gender_key) FROM dim_gender GROUP BY sex
), delivered AS (
    SELECT DISTINCT unnest(['icd', 'gender', 'region']) AS dimension,
        unnest([icd_code, sex, region_code]) AS code
    FROM pending_rows
), chosen AS (
    SELECT d.dimension, d.code, first(version_key ORDER BY m.code <> d.code, version_key) AS key
    FROM delivered d JOIN members m
        ON m.dimension = d.dimension AND lower(rtrim(m.code, ' ')) = lower(rtrim(d.code, ' '))
    GROUP BY ALL
)
SELECT i.key AS icd_key, g.key AS gender_key, r.key AS region_key,
    registration_totals AS cumulative_totals, report_date
FROM pending_rows
JOIN chosen i ON i.dimension = 'icd' AND i.code = icd_code
JOIN chosen g ON g.dimension = 'gender' AND g.code = sex
JOIN chosen r ON r.dimension = 'region' AND r.code = region_code
