WITH cells AS (
    SELECT source_file, arrived_at, icd_code, registration_totals AS total,
        replace(replace(lower(sex), 'females', 'Female'), 'males', 'Male') AS sex,
        trim(right(rtrim(region_label, ' '), 9), ' ') AS region_code
    FROM staged_registrations
    WHERE length(icd_code) <= 10 AND NOT contains(icd_code, '-') AND length(icd_description) <= 100
        AND length(region_label) <= 100 AND length(rtrim(region_label, ' ')) >= 10
        AND report_date IS NOT NULL
)
SELECT source_file, arrived_at, icd_code, region_code,
    (sum(total) FILTER (sex = 'persons'))::BIGINT AS stated_total,
    (sum(total) FILTER (sex = 'Female'))::BIGINT AS female_total,
    (sum(total) FILTER (sex = 'Male'))::BIGINT AS male_total,
    count(*) - count(total) AS withheld_cells,
    count(*) - count(DISTINCT sex) AS repeated_rows,
    stated_total - coalesce(female_total, 0) - coalesce(male_total, 0) AS difference
FROM cells
WHERE sex IN ('persons', 'Female', 'Male')
GROUP BY source_file, arrived_at, icd_code, region_code
HAVING difference <> 0 AND coalesce(female_total, male_total) IS NOT NULL
