"""DuckDB equivalents of the corpus jobs that can be expressed in plain SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
),
worded AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
item_windows AS (
    SELECT DISTINCT item, least(len(words), 10) AS length, array_to_string(words[first:first + 9], ' ') AS wording
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first FROM worded WHERE item IS NOT NULL)
    WHERE len(words) > 0
),
document_windows AS (
    SELECT doc_id, length, unnest(generate_series(1, len(words) - length + 1)) AS first,
        unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN generate_series(1, len(words) - length + 1)])
            AS wording
    FROM (SELECT *, unnest((SELECT list(DISTINCT length) FROM item_windows)) AS length FROM worded)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(first, first + length)) AS place
        FROM document_windows JOIN item_windows USING (length, wording)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE worded.doc_id IS NOT NULL
"""
