SELECT *, stated_total - region_total AS difference
FROM (
    SELECT source_file, arrived_at, icd_code, sex,
        (sum(registration_totals) FILTER (is_total))::BIGINT AS stated_total,
        coalesce(sum(registration_totals) FILTER (NOT is_total), 0)::BIGINT AS region_total,
        count(*) FILTER (NOT is_total AND registration_totals IS NULL) AS withheld_cells
    FROM (
        SELECT *, lower(rtrim(region_label, ' ')) = 'england' AS is_total FROM staged_registrations
        WHERE icd_code IS NOT NULL AND sex IS NOT NULL AND region_label IS NOT NULL
    )
    GROUP BY source_file, arrived_at, icd_code, sex
)
WHERE stated_total <> region_total
