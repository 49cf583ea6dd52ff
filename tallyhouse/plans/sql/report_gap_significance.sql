-- uses: report_region_gap
WITH sized AS (
    SELECT icd_description, north_east_incidence AS a, south_west_incidence AS b,
        (sum(north_east_incidence) OVER ())::DOUBLE AS all_a,
        (sum(south_west_incidence) OVER ())::DOUBLE AS all_b
    FROM report_region_gap
)
SELECT icd_description, a AS north_east_incidence, b AS south_west_incidence,
    CASE WHEN all_a > 0 AND all_b > 0 AND p > 0 AND p < 1
        THEN (a / all_a - b / all_b) / sqrt(p * (1 - p) * (1 / all_a + 1 / all_b))
    END AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS noticeable
FROM (SELECT *, (a + b) / nullif(all_a + all_b, 0) AS p FROM sized)
