-- uses: staged_members, stored_versions
WITH RECURSIVE pairs AS (
    SELECT dimension, code, member_text FROM stored_versions
    UNION SELECT dimension, code, member_text FROM staged_members
), links AS (
    SELECT DISTINCT dimension, a.code AS one, b.code AS other
    FROM pairs a JOIN pairs b USING (dimension, member_text)
), reach (dimension, code, relative) AS (
    SELECT dimension, code, code FROM pairs
    UNION
    SELECT reach.dimension, code, other
    FROM reach JOIN links ON links.dimension = reach.dimension AND one = relative
)
SELECT dimension, code, min(relative) AS family_code, count(DISTINCT relative) AS family_size
FROM reach
GROUP BY dimension, code
