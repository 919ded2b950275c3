WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
           unnest([array_to_string(words[i : i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS run
    FROM texts
), repeats AS (
    SELECT doc_id, place, word,
           run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS starts_repeat
    FROM places
), judged AS (
    SELECT *, bool_or(starts_repeat)
              OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
