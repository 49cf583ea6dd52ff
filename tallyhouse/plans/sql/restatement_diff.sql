-- uses: cell_totals
SELECT *,
    CASE
        WHEN loaded_total IS NULL THEN 'added'
        WHEN staged_total IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change
FROM (
    SELECT report_date, icd_code, sex, region_code,
        max(total) FILTER (origin = 'loaded') AS loaded_total,
        max(total) FILTER (origin = 'staged') AS staged_total
    FROM (
        SELECT * FROM cell_totals
        QUALIFY count(DISTINCT origin) OVER (PARTITION BY report_date) = 2
    )
    GROUP BY ALL
)
WHERE loaded_total IS DISTINCT FROM staged_total
