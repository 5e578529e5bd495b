-- The exact mentions of the four commonest licences, word by word.
WITH phrases(phrase, label) AS (
  VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
         ('cc by', 'cc-by'), ('mit license', 'mit')
), words AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), runs AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM words)
), mentions AS (
  SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
  FROM runs JOIN phrases ON starts_with(run || ' ', phrase || ' ')
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM words LEFT JOIN mentions USING (doc_id)
