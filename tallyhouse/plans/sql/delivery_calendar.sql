WITH delivered AS (
    SELECT split_part(source_file, '/', 1) AS feed, report_date,
        count(DISTINCT (source_file, arrived_at)) AS arrivals,
        min(arrived_at) AS first_arrival
    FROM staged_registrations
    WHERE report_date IS NOT NULL
    GROUP BY ALL
), due AS (
    SELECT feed, report_date
    FROM (
        SELECT feed, min(report_date) AS low, max(report_date) AS high FROM delivered GROUP BY feed
    )
    JOIN (SELECT DISTINCT report_date FROM delivered) ON report_date BETWEEN low AND high
)
SELECT feed, report_date, coalesce(arrivals, 0) AS arrivals, first_arrival,
    (first_arrival::DATE - report_date)::INT AS lag_days,
    CASE
        WHEN first_arrival IS NULL THEN 'missing'
        WHEN EXISTS (
            SELECT 1 FROM delivered later
            WHERE later.feed = d.feed AND later.report_date > d.report_date
                AND later.first_arrival < d.first_arrival
        ) THEN 'out_of_order'
        ELSE 'in_order'
    END AS status
FROM due LEFT JOIN delivered d USING (feed, report_date)
