-- uses: pending_facts
SELECT * FROM pending_facts WHERE report_date = (SELECT min(report_date) FROM pending_rows)
