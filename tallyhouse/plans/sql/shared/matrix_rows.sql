-- uses: described_rows
SELECT *,
    max(len(cells)) OVER sheet AS width,
    min(row_idx) FILTER (is_marker AND row_idx >= 9) OVER sheet AS marker_row,
    CASE WHEN regexp_full_match(stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND stamp >= '0001'
        THEN try_cast(stamp AS DATE)
    END AS report_date
FROM (SELECT *, replace(right(file_path, 15), '.xlsx', '') AS stamp FROM described_rows)
WHERE sheet_name = 'Table 4'
WINDOW sheet AS (PARTITION BY file_path)
