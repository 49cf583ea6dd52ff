WITH cells AS (
    SELECT DISTINCT source_file, arrived_at, icd_code, sex, region_label,
        registration_totals AS total,
        lower(rtrim(region_label, ' ')) IS NOT DISTINCT FROM 'england' AS is_total
    FROM staged_registrations
    WHERE icd_code IS NOT NULL AND sex IS NOT NULL
)
SELECT source_file, arrived_at, icd_code, sex, region_label,
    (sum(total) FILTER (is_total) OVER matrix_row
        - coalesce(sum(total) FILTER (NOT is_total) OVER matrix_row, 0))::BIGINT AS implied_total
FROM cells
WINDOW matrix_row AS (PARTITION BY source_file, arrived_at, icd_code, sex)
QUALIFY total IS NULL AND region_label IS NOT NULL AND NOT is_total AND implied_total >= 0
    AND count(*) FILTER (is_total) OVER matrix_row = 1
    AND count(*) FILTER (total IS NULL) OVER matrix_row = 1
