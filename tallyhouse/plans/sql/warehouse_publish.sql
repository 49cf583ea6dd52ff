-- uses: merged_versions, dim_gender_load
WITH loads AS (
    SELECT load_no::INT AS load_no, coalesce(max(report_date), DATE '-infinity') AS through
    FROM range(3) numbers(load_no)
    LEFT JOIN (
        SELECT report_date, row_number() OVER (ORDER BY report_date) AS place
        FROM (SELECT DISTINCT report_date FROM pending_rows)
    ) ON place <= load_no
    GROUP BY ALL
), published AS (
    SELECT 'staged_registrations' AS object_name, registration_totals AS amount, report_date
    FROM staged_registrations
    UNION ALL BY NAME
    SELECT 'staging_clean_view' AS object_name, registration_totals AS amount, report_date
    FROM staging_clean_view
    UNION ALL BY NAME
    SELECT 'fact_registrations' AS object_name, cumulative_totals AS amount, report_date
    FROM fact_registrations
    UNION ALL BY NAME
    SELECT 'fact_registrations' AS object_name, registration_totals AS amount, report_date,
        report_date AS opened_on
    FROM pending_rows
    UNION ALL BY NAME
    SELECT 'dim_' || dimension AS object_name, version_key, opened_on, open_until
    FROM merged_versions
    UNION ALL BY NAME
    SELECT 'dim_gender' AS object_name, gender_key AS version_key,
        (SELECT min(report_date) FROM pending_rows p
         WHERE p.sex = g.sex AND g.gender_key NOT IN (SELECT gender_key FROM dim_gender)) AS opened_on
    FROM dim_gender_load g
), objects AS (
    SELECT unnest(['staged_registrations', 'staging_clean_view', 'fact_registrations',
                   'dim_icd', 'dim_region', 'dim_gender']) AS object_name, *
    FROM loads
)
SELECT load_no, o.object_name, count(p.object_name) AS row_count,
    if(o.object_name IN ('dim_icd', 'dim_region'), count(*) FILTER (open_until > through), NULL)
        AS open_rows,
    max(version_key) AS highest_key, sum(amount)::BIGINT AS total, max(report_date) AS latest_date
FROM objects o
LEFT JOIN published p ON p.object_name = o.object_name AND coalesce(opened_on <= through, true)
GROUP BY load_no, o.object_name
