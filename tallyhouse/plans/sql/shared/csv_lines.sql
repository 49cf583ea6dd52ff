WITH lines AS (
    SELECT file_path, modified_at, regexp_replace(line, '\r$', '') AS line
    FROM (SELECT *, unnest(string_split(body, chr(10))[2:]) AS line FROM csv_files)
), pieces AS (
    SELECT *, regexp_extract_all(line || ',', '"(?:[^"\\]|\\+[^\\])*",|[^,]*,') AS raw
    FROM lines
    WHERE line <> ''
), fields AS (
    SELECT *,
        [if(x LIKE '"%",', replace(x[2:-3], '\"', '"'), x[:-2]) FOR x IN raw] AS f
    FROM pieces
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[5], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(f[5] AS DECIMAL(38, 18))
        END AS number,
        CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[6] >= '0001'
            THEN try_cast(f[6] AS DATE)
        END AS report_date
    FROM fields
)
SELECT file_path AS source_file, modified_at AS arrived_at,
    f[1] AS icd_code, f[2] AS icd_description, f[3] AS sex, f[4] AS region_label,
    if(number = trunc(number), try_cast(number AS BIGINT), NULL) AS registration_totals,
    report_date,
    len(f) = 6 AND NOT list_contains(f, '')
        AND length(f[1]) <= 50 AND length(f[2]) <= 100
        AND length(f[3]) <= 10 AND length(f[4]) <= 100
        AND registration_totals IS NOT NULL AND report_date IS NOT NULL AS accepted
FROM typed
