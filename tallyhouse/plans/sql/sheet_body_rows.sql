-- uses: matrix_rows
SELECT file_path, row_idx,
    [cells[i + 1] FOR i IN range(first_dropped::INT, width)] AS cells,
    first_dropped
FROM (
    SELECT *, count(cells[1]) OVER (PARTITION BY file_path) = 0 AS first_dropped
    FROM matrix_rows
    WHERE row_idx >= 9 AND coalesce(row_idx < marker_row, true) AND is_filled
)
