WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents),
sets AS (
  SELECT doc_id, list_distinct([array_to_string(words[n:n + 4], ' ')
                   FOR n IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS members
  FROM worded),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
  SELECT a.doc_id AS one, b.doc_id AS other
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, len(members) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
