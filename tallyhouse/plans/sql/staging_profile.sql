WITH texts AS (
    SELECT 'icd_code' AS column_name, icd_code AS v FROM staged_registrations
    UNION ALL SELECT 'icd_description', icd_description FROM staged_registrations
    UNION ALL SELECT 'sex', sex FROM staged_registrations
    UNION ALL SELECT 'region_label', region_label FROM staged_registrations
), limits (column_name, allowed) AS (
    VALUES ('icd_code', 50), ('icd_description', 100), ('sex', 10), ('region_label', 100)
)
SELECT limits.column_name,
    count(texts.column_name) - count(v) AS null_count,
    count(DISTINCT v) AS distinct_count,
    min(v) AS min_value,
    max(v) AS max_value,
    max(length(v))::INT AS max_length,
    count(*) FILTER (length(v) > allowed) AS over_limit
FROM limits LEFT JOIN texts ON limits.column_name = texts.column_name
GROUP BY limits.column_name
UNION ALL
SELECT 'registration_totals', count(*) - count(v), count(DISTINCT v),
    min(v)::VARCHAR, max(v)::VARCHAR, NULL, NULL
FROM (SELECT registration_totals AS v FROM staged_registrations)
UNION ALL
SELECT 'report_date', count(*) - count(v), count(DISTINCT v),
    min(v)::VARCHAR, max(v)::VARCHAR, NULL, NULL
FROM (SELECT report_date AS v FROM staged_registrations)
