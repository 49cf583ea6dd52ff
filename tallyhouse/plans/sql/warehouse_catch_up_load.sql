-- uses: pending_facts
SELECT icd_key, gender_key, region_key, cumulative_totals, report_date FROM fact_registrations
UNION ALL
SELECT icd_key, gender_key, region_key, cumulative_totals, report_date FROM pending_facts
