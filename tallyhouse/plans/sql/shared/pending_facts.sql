-- uses: merged_versions, dim_gender_load
WITH open_keys AS (
    SELECT dimension, code, report_date, max(version_key) AS version_key,
        arg_max(member_text, version_key) AS member_text
    FROM (SELECT DISTINCT dimension, code, report_date FROM staged_members)
    JOIN merged_versions USING (dimension, code)
    WHERE opened_on <= report_date AND report_date < open_until
    GROUP BY ALL
)
SELECT i.version_key AS icd_key, gender_key, r.version_key AS region_key,
    registration_totals AS cumulative_totals, p.report_date,
    i.member_text AS icd_description, sex, r.member_text AS region_name
FROM pending_rows p
JOIN (SELECT sex, max(gender_key) AS gender_key FROM dim_gender_load GROUP BY sex) USING (sex)
JOIN open_keys i
    ON i.dimension = 'icd' AND i.code = icd_code AND i.report_date = p.report_date
JOIN open_keys r
    ON r.dimension = 'region' AND r.code = region_code AND r.report_date = p.report_date
