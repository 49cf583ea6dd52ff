-- uses: pending_rows
SELECT gender_key, sex FROM dim_gender
UNION ALL
SELECT (SELECT coalesce(max(gender_key), 0) FROM dim_gender)
    + row_number() OVER (ORDER BY min(report_date), sex), sex
FROM pending_rows ANTI JOIN dim_gender USING (sex)
GROUP BY sex
