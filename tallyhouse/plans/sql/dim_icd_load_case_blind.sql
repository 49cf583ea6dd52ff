-- uses: pending_rows
WITH days AS (
    SELECT icd_code, icd_description, report_date,
        lower(rtrim(icd_code, ' ')) AS code,
        lower(rtrim(icd_description, ' ')) AS text
    FROM pending_rows
    QUALIFY row_number() OVER (
        PARTITION BY code, report_date ORDER BY icd_description, icd_code
    ) = 1
), stored AS (
    SELECT *, lower(rtrim(icd_code, ' ')) AS code, lower(rtrim(icd_description, ' ')) AS text
    FROM dim_icd
), every_version AS (
    SELECT *, DATE '-infinity' AS opened_on FROM stored
    UNION ALL
    SELECT (SELECT coalesce(max(icd_key), 0) FROM dim_icd)
            + row_number() OVER (ORDER BY report_date, icd_code),
        icd_code, icd_description, report_date, NULL, code, text, report_date
    FROM (SELECT *, lag(text) OVER (PARTITION BY code ORDER BY report_date) AS earlier FROM days) d
    WHERE text <> earlier OR earlier IS NULL AND NOT EXISTS (
        SELECT 1 FROM stored v WHERE v.code = d.code AND v.text = d.text AND v.end_date IS NULL
    )
)
SELECT icd_key, icd_code, icd_description, start_date,
    coalesce(end_date, (
        SELECT min(report_date) FROM days d
        WHERE d.code = v.code AND d.text <> v.text AND d.report_date > v.opened_on
    )) AS end_date
FROM every_version v
