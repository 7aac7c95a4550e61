WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start,
        unnest(list_transform(range(len(words) - 19), lambda n: array_to_string(words[n + 1:n + 20], ' '))) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, word, start,
        phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1 AS repeats
    FROM words
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
