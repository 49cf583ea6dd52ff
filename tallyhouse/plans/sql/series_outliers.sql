-- uses: series_increments
WITH centred AS (
    SELECT *, median(increment::DOUBLE) OVER series AS usual_step, count(*) OVER series AS steps
    FROM series_increments
    WHERE increment IS NOT NULL
    WINDOW series AS (PARTITION BY feed, icd_code, sex, region_code)
), measured AS (
    SELECT *,
        median(abs(increment - usual_step)) OVER (PARTITION BY feed, icd_code, sex, region_code)
            AS spread
    FROM centred
)
SELECT feed, icd_code, sex, region_code, report_date, increment, usual_step, spread,
    if(increment < 0, 'fall', 'spike') AS kind
FROM measured
WHERE increment < 0 OR steps >= 5
    AND increment > (report_date - previous_date) * (usual_step + 5 * greatest(spread, 1))
