-- uses: staged_members, pending_rows, stored_versions
WITH days AS (
    SELECT dimension, code, report_date, min(member_text) AS member_text
    FROM staged_members
    WHERE report_date IN (SELECT report_date FROM pending_rows)
    GROUP BY ALL
), opened AS (
    SELECT * FROM (
        SELECT *,
            lag(member_text) OVER (PARTITION BY dimension, code ORDER BY report_date) AS earlier
        FROM days
    ) d
    WHERE member_text <> earlier OR earlier IS NULL AND NOT EXISTS (
        SELECT 1 FROM stored_versions v
        WHERE v.dimension = d.dimension AND v.code = d.code AND v.member_text = d.member_text
            AND v.end_date IS NULL
    )
), every_version AS (
    SELECT *, DATE '-infinity' AS opened_on FROM stored_versions
    UNION ALL
    SELECT dimension,
        (SELECT coalesce(max(version_key), 0) FROM stored_versions v
         WHERE v.dimension = o.dimension)
            + row_number() OVER (PARTITION BY dimension ORDER BY report_date, code),
        code, member_text, report_date, NULL, report_date
    FROM opened o
), closings AS (
    SELECT v.dimension, v.version_key, min(d.report_date) AS closed_on
    FROM every_version v JOIN days d USING (dimension, code)
    WHERE d.report_date > v.opened_on AND d.member_text <> v.member_text
    GROUP BY ALL
)
SELECT dimension, version_key, code, member_text, start_date,
    coalesce(v.end_date, closed_on) AS end_date,
    opened_on,
    if(v.end_date IS NULL, coalesce(closed_on, DATE 'infinity'), DATE '-infinity') AS open_until
FROM every_version v LEFT JOIN closings USING (dimension, version_key)
