-- uses: sheet_headers, sheet_body_rows
WITH ids AS (
    SELECT file_path,
        min(col_idx) FILTER (header = 'ICD-10 code') AS code_at,
        min(col_idx) FILTER (header = 'Site description') AS description_at,
        min(col_idx) FILTER (header = 'Sex') AS sex_at
    FROM sheet_headers
    WHERE role = 'id'
    GROUP BY file_path
    HAVING count(*) = 3
), records AS (
    SELECT file_path, row_idx, col_idx,
        cells[code_at + 1] AS icd_code,
        cells[description_at + 1] AS icd_description,
        cells[sex_at + 1] AS sex,
        header AS region_label,
        cells[col_idx + 1] AS raw_value,
        CASE WHEN raw_value SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(raw_value AS DECIMAL(38, 18))
        END AS number,
        report_date
    FROM matrix_rows
    JOIN (SELECT * EXCLUDE (cells) FROM sheet_body_rows) USING (file_path, row_idx)
    JOIN ids USING (file_path)
    JOIN sheet_headers USING (file_path)
    WHERE role = 'region' AND NOT (first_dropped AND col_idx = 0)
)
SELECT * EXCLUDE (number, report_date),
    if(number = trunc(number), try_cast(number AS BIGINT), NULL) AS registration_totals,
    report_date
FROM records
