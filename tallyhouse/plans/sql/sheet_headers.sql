-- uses: matrix_rows
WITH merged AS (
    SELECT file_path, i::INT AS col_idx,
        coalesce(
            string_agg(stripped[i + 1], ' ' ORDER BY row_idx)
                FILTER (row_idx BETWEEN 5 AND 8 AND stripped[i + 1] <> ''),
            ''
        ) AS header
    FROM (SELECT *, unnest(range(width)) AS i FROM matrix_rows)
    GROUP BY file_path, i
)
SELECT file_path, col_idx, header,
    CASE
        WHEN header = '' THEN 'blank'
        WHEN header IN ('ICD-10 code', 'Site description', 'Sex') AND nth = 1 THEN 'id'
        ELSE 'region'
    END AS role,
    header <> '' AND nth > 1 AS repeated
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, header ORDER BY col_idx) AS nth FROM merged
)
