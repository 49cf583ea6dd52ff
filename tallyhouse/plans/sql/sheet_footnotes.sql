-- uses: matrix_rows
SELECT file_path, marker_row,
    string_agg(line, chr(10) ORDER BY row_idx) FILTER (line <> '') AS notes,
    count(*) FILTER (line <> '') AS line_count,
    count(*) FILTER (len([c FOR c IN stripped IF regexp_full_match(c, '[0-9]+')]) > 0)
        AS numeric_rows
FROM (
    SELECT *, array_to_string([c FOR c IN stripped IF c <> ''], ' ') AS line
    FROM matrix_rows
    WHERE row_idx >= marker_row
)
GROUP BY file_path, marker_row
