"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

RULE_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
        coalesce(nullif(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), ''), trim(line, ' ')) AS plain
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM docs) WHERE n_words > 0
), judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain) AS holders,
        holders > 10 OR holders >= 3 AND 2 * holders > count(DISTINCT doc_id) OVER (PARTITION BY source) AS removed
    FROM lines
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (removed) AS lost_lines,
        sum(n_words) FILTER (removed) AS lost_words
    FROM judged_lines GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS spelled
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(spelled) OVER (PARTITION BY doc_id, spelled) > 1), range(3) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND n_words - n_removed_words >= 50 AND 100 * n_removed_words <= 70 * n_words AS kept,
    n_removed_lines, n_removed_words
FROM measured
"""
