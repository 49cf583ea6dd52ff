-- uses: described_rows
WITH anchored AS (
    SELECT *,
        min(row_idx) FILTER (list_contains(stripped, 'ICD-10 code'))
            OVER (PARTITION BY file_path, sheet_name) AS header_row
    FROM described_rows
), ended AS (
    SELECT *,
        min(row_idx) FILTER (is_marker AND row_idx > header_row)
            OVER (PARTITION BY file_path, sheet_name) AS end_row
    FROM anchored
)
SELECT file_path, sheet_name, header_row,
    (min(list_position(stripped, 'ICD-10 code')) FILTER (row_idx = header_row) - 1)::INT
        AS code_col,
    header_row - 8 AS row_shift,
    CASE WHEN header_row IS NOT NULL
        THEN count(*) FILTER (
            is_filled AND row_idx > header_row AND coalesce(row_idx < end_row, true)
        )
    END AS data_rows,
    max(len(cells))::INT AS column_count
FROM ended
GROUP BY file_path, sheet_name, header_row
