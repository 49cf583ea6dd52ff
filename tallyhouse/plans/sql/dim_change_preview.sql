-- uses: staged_members, pending_rows, stored_versions
WITH delivered AS (
    SELECT dimension, code, min(member_text) AS new_text
    FROM staged_members
    WHERE report_date = (SELECT min(report_date) FROM pending_rows)
    GROUP BY ALL
), held AS (
    SELECT dimension, code, list(member_text ORDER BY version_key DESC) AS texts
    FROM stored_versions
    WHERE end_date IS NULL
    GROUP BY ALL
)
SELECT dimension, code,
    CASE
        WHEN new_text IS NULL THEN 'absent'
        WHEN texts IS NULL THEN 'insert'
        WHEN list_contains(texts, new_text) THEN 'keep'
        ELSE 'replace'
    END AS action,
    texts[1] AS old_text, new_text,
    coalesce(len(list_filter(texts, lambda t: t <> new_text)), 0) AS versions_to_close
FROM delivered FULL JOIN held USING (dimension, code)
WHERE EXISTS (SELECT 1 FROM pending_rows)
