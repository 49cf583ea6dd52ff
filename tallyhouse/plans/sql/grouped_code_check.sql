WITH cells AS (
    SELECT source_file, arrived_at, icd_code, sex, region_label, registration_totals AS total
    FROM staged_registrations
    WHERE icd_code IS NOT NULL AND sex IS NOT NULL AND region_label IS NOT NULL
        AND registration_totals IS NOT NULL
), ranges AS (
    SELECT DISTINCT * FROM cells WHERE regexp_full_match(icd_code, '[A-Z][0-9]{2}-[A-Z][0-9]{2}')
)
SELECT g.source_file, g.arrived_at, g.icd_code, g.sex, g.region_label,
    g.total AS stated_total,
    coalesce(sum(m.total), 0)::BIGINT AS member_total,
    count(m.total) AS member_rows
FROM ranges g
LEFT JOIN cells m
    ON m.source_file = g.source_file AND m.arrived_at = g.arrived_at AND m.sex = g.sex
    AND m.region_label = g.region_label AND NOT contains(m.icd_code, '-')
    AND left(m.icd_code, 3) BETWEEN left(g.icd_code, 3) AND right(g.icd_code, 3)
GROUP BY g.source_file, g.arrived_at, g.icd_code, g.sex, g.region_label, g.total
HAVING g.total <> coalesce(sum(m.total), 0)
