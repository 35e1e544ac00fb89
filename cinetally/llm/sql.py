"""Reference DuckDB SQL implementations of the corpus queries, used by the tests to validate query results."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum(list_transform(list_zip(q.vector, c.vector), lambda pair: pair[1] * pair[2]))::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

PASSAGE_REMOVALS = f"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, unnest(list_transform(
        range(1, len(words) - 33), lambda place: array_to_string(words[place:place + 34], ' ')
    )) AS passage
    FROM worded
), starts AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM places
), judged AS (
    SELECT doc_id, word, place,
           bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
