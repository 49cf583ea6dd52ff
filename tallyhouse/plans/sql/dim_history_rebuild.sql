-- uses: staged_members
WITH days AS (
    SELECT dimension, code, report_date, min(member_text) AS member_text
    FROM staged_members
    GROUP BY ALL
), changes AS (
    SELECT * FROM days
    QUALIFY member_text IS DISTINCT FROM
        lag(member_text) OVER (PARTITION BY dimension, code ORDER BY report_date)
)
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY report_date, code) AS version_key,
    code, member_text, report_date AS start_date,
    lead(report_date) OVER (PARTITION BY dimension, code ORDER BY report_date) AS end_date
FROM changes
