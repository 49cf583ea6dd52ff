WITH ranked AS (
    SELECT region_code, age, sum(cumulative_totals)::BIGINT AS total,
        rank() OVER (PARTITION BY age ORDER BY sum(cumulative_totals) DESC) AS place
    FROM (SELECT *, dense_rank() OVER (ORDER BY report_date DESC) AS age FROM fact_registrations)
    JOIN dim_region USING (region_key)
    GROUP BY region_code, age
)
SELECT region_code,
    a.total AS latest_total, a.place AS latest_rank,
    b.total AS previous_total, b.place AS previous_rank,
    b.place - a.place AS places_gained
FROM (SELECT * FROM ranked WHERE age = 1) a
FULL JOIN (SELECT * FROM ranked WHERE age = 2) b USING (region_code)
