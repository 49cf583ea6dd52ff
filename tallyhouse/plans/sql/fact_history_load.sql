-- uses: dated_facts
SELECT * EXCLUDE (source_file, arrived_at) FROM dated_facts
