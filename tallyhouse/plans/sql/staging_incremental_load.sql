-- uses: csv_lines
SELECT * EXCLUDE (arrived_at, accepted),
    if(arrived_at < TIMESTAMP '2024-04-25 00:00:00', 1, 2) AS staged_in_run
FROM csv_lines
WHERE accepted
