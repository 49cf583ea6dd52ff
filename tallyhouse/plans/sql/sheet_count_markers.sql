-- uses: sheet_unpivot
SELECT regexp_replace(trim(coalesce(raw_value, ''), ' '), '[0-9]+', '9', 'g') AS marker,
    count(*) AS cell_count,
    count(DISTINCT file_path) AS file_count,
    min(raw_value) AS example
FROM sheet_unpivot
WHERE registration_totals IS NULL
GROUP BY 1
