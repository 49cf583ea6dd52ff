-- uses: csv_lines
SELECT file_path,
    count(*) FILTER (accepted) AS accepted_lines,
    count(*) FILTER (NOT accepted) AS rejected_lines,
    coalesce(sum(registration_totals) FILTER (accepted), 0)::BIGINT AS accepted_total,
    max(report_date) FILTER (accepted) AS latest_date
FROM csv_files LEFT JOIN csv_lines ON source_file = file_path
GROUP BY file_path
