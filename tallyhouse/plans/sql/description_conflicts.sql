-- uses: staged_members
SELECT dimension, code, report_date,
    list_sort(list(DISTINCT member_text)) AS texts,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count
FROM staged_members
GROUP BY dimension, code, report_date
HAVING count(DISTINCT member_text) > 1
