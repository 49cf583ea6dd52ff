-- uses: csv_lines
-- Using this step first makes later steps read the CSV files in place of the staging table.
SELECT * EXCLUDE (accepted) FROM csv_lines WHERE accepted
