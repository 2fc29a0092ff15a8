-- TF-IDF weight of every word in every document; lines with the same id count once.
WITH lines AS (
  SELECT line_id, any_value(doc_id) AS doc_id, any_value(text) AS text FROM text_lines GROUP BY line_id
), words AS (
  SELECT doc_id, unnest(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS word FROM lines
), counts AS (
  SELECT doc_id, word, count(*) AS count FROM words WHERE word <> '' GROUP BY doc_id, word
), spread AS (
  SELECT word, count(*) AS docs FROM counts GROUP BY word
)
SELECT doc_id, word, count, docs, count * ln((SELECT count(*) FROM (SELECT DISTINCT doc_id FROM counts)) / docs) AS weight
FROM counts JOIN spread USING (word)
