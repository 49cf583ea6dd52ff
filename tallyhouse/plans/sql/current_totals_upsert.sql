-- uses: cell_totals
SELECT icd_code, sex, region_code, report_date, total AS current_total, origin
FROM cell_totals
QUALIFY row_number() OVER (
    PARTITION BY icd_code, sex, region_code ORDER BY report_date DESC, origin = 'staged' DESC
) = 1
