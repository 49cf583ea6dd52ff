-- uses: dated_facts, last_copy_rows
WITH reloaded AS (
    SELECT * FROM last_copy_rows
    WHERE report_date <= (SELECT max(report_date) FROM fact_registrations)
)
SELECT icd_key, gender_key, region_key, cumulative_totals, report_date
FROM fact_registrations ANTI JOIN reloaded USING (report_date)
UNION ALL
SELECT icd_key, gender_key, region_key, cumulative_totals, report_date
FROM dated_facts SEMI JOIN reloaded USING (source_file, arrived_at, report_date)
