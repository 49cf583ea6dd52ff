-- uses: staging_clean_view
SELECT * FROM staging_clean_view
WHERE report_date > (SELECT coalesce(max(report_date), DATE '-infinity') FROM fact_registrations)
