-- uses: sheet_headers
WITH sheets AS (
    SELECT DISTINCT file_path, split_part(file_path, '/', 1) AS feed, report_date
    FROM matrix_rows
    WHERE report_date IS NOT NULL AND ends_with(file_path, '.xlsx')
), days AS (
    SELECT feed, report_date,
        coalesce(list(DISTINCT header) FILTER (role = 'region'), []) AS headers
    FROM sheets LEFT JOIN sheet_headers USING (file_path)
    GROUP BY feed, report_date
), steps AS (
    SELECT *, lag(report_date) OVER by_date AS previous_date, lag(headers) OVER by_date AS earlier
    FROM days
    WINDOW by_date AS (PARTITION BY feed ORDER BY report_date)
    QUALIFY previous_date IS NOT NULL
)
SELECT feed, report_date, unnest([h FOR h IN headers IF NOT list_contains(earlier, h)]) AS header,
    'added' AS change, previous_date
FROM steps
UNION ALL
SELECT feed, report_date, unnest([h FOR h IN earlier IF NOT list_contains(headers, h)]),
    'removed', previous_date
FROM steps
