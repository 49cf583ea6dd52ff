-- uses: stored_versions
WITH v AS (
    SELECT *,
        lead(start_date) OVER (
            PARTITION BY dimension, code ORDER BY start_date, version_key
        ) AS next_start,
        count(*) FILTER (end_date IS NULL) OVER (PARTITION BY dimension, code) AS open_count
    FROM stored_versions
)
SELECT dimension, version_key, problem, code
FROM (
    SELECT *, 'reversed' AS problem FROM v WHERE end_date < start_date
    UNION ALL SELECT *, 'overlap' FROM v WHERE coalesce(end_date, DATE 'infinity') > next_start
    UNION ALL SELECT *, 'gap' FROM v WHERE end_date < next_start
    UNION ALL SELECT *, 'several_open' FROM v WHERE end_date IS NULL AND open_count > 1
    UNION ALL SELECT *, 'none_open' FROM v WHERE next_start IS NULL AND open_count = 0
)
