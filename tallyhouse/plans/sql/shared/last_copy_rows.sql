-- uses: staging_clean_view
SELECT * FROM staging_clean_view c
WHERE arrived_at = (
    SELECT max(arrived_at) FROM staged_registrations s WHERE s.source_file = c.source_file
)
