WITH texts AS (
  SELECT kind, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), lengths AS (
  SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE kind = 'item' AND len(words) > 0
), passages AS (
  SELECT kind, id, n,
    unnest(range(1, len(words) - n + 2)) AS start,
    unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
  FROM texts, lengths
  WHERE kind = 'document' OR n = least(len(words), 10)
), hit_words AS (
  SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.n)) AS word
  FROM passages d JOIN passages i USING (passage)
  WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
  count(DISTINCT item) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
  count(word) > 0 AS contaminated
FROM texts LEFT JOIN hit_words USING (id)
WHERE kind = 'document'
GROUP BY id, len(words)
