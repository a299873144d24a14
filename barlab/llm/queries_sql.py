"""DuckDB versions of the corpus queries expressible in SQL, run on views named after the input tables."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))])
               AS passage
    FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
               AS passage
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM passages JOIN windows USING (width, passage)
), found AS (
    SELECT doc_id, list_distinct(list(word)) AS hit_words,
           list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(len(hit_words), 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
       coalesce(len([word FOR word IN hit_words IF NOT list_contains(hit_words, word - 1)]), 0) AS n_spans
FROM split LEFT JOIN found ON found.doc_id = split.id
WHERE NOT is_item
"""
