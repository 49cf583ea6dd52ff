-- uses: stored_versions
-- DuckDB's edit distance counts bytes, so each pair's characters are first renumbered into ASCII.
WITH steps AS (
    SELECT dimension, version_key, code, start_date AS change_date,
        lag(member_text) OVER (
            PARTITION BY dimension, code ORDER BY start_date, version_key
        ) AS old_text,
        member_text AS new_text
    FROM stored_versions
    QUALIFY old_text IS NOT NULL
), spelled AS (
    SELECT *,
        regexp_extract_all(lower(rtrim(old_text, ' ')), '(?s).') AS a,
        regexp_extract_all(lower(rtrim(new_text, ' ')), '(?s).') AS b
    FROM steps
), measured AS (
    SELECT * EXCLUDE (a, b, alphabet),
        levenshtein(
            coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''), ''),
            coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''), '')
        )::INT AS distance
    FROM (SELECT *, list_distinct(a || b) AS alphabet FROM spelled)
)
SELECT *,
    CASE
        WHEN old_text = new_text THEN 'same'
        WHEN distance = 0 THEN 'cosmetic'
        WHEN distance <= 2 THEN 'typo'
        ELSE 'rename'
    END AS kind
FROM measured
