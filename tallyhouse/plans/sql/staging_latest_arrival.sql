SELECT *, count(*) AS copies
FROM (
    SELECT * FROM staged_registrations
    QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY source_file)
)
GROUP BY ALL
