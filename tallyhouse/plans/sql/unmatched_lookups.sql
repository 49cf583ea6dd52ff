-- uses: staged_members, stored_versions
WITH wanted AS (
    SELECT dimension, code, registration_totals, report_date FROM staged_members
    UNION ALL SELECT 'gender', sex, registration_totals, report_date FROM staging_clean_view
), known AS (
    SELECT dimension, code, end_date FROM stored_versions
    UNION ALL SELECT 'gender', sex, NULL FROM dim_gender
)
SELECT dimension, code AS member,
    if(is_known, 'closed', 'unknown') AS reason,
    count(*) AS row_count,
    sum(registration_totals)::BIGINT AS lost_total,
    min(report_date) AS first_date,
    max(report_date) AS last_date
FROM wanted
ANTI JOIN (SELECT * FROM known WHERE end_date IS NULL) USING (dimension, code)
LEFT JOIN (SELECT DISTINCT dimension, code, true AS is_known FROM known) USING (dimension, code)
GROUP BY dimension, code, is_known
