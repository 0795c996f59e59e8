"""Reference implementations of selected corpus jobs in plain DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

WORDS_LEFT_AFTER_SUBSTRING_DEDUP = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS list FROM documents)),
windows AS (
    SELECT *, count(*) OVER ahead = 50 AS is_whole, md5(string_agg(word, ' ') OVER ahead) AS digest FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY digest) AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
