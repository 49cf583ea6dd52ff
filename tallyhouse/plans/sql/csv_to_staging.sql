-- uses: csv_lines
SELECT * EXCLUDE (arrived_at, accepted) FROM csv_lines WHERE accepted
