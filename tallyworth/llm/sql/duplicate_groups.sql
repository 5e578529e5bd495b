-- Every pair of documents compared on its full sets of two-word shingles.
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, shingle
  FROM (
    SELECT doc_id, unnest(if(len(words) < 2, words, list_transform(
             list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]))) AS shingle
    FROM words
  )
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
  SELECT doc_id, doc_id AS reached FROM sizes
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
