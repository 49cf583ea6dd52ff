SELECT * FROM region_matrix
UNPIVOT INCLUDE NULLS (
    registration_totals FOR region
    IN (COLUMNS(* EXCLUDE (file_path, report_date, icd_code, icd_description, sex)))
)
