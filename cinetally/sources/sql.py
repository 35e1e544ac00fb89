"""What the fetch and ingest queries return, stated in DuckDB SQL. The tests compare the two."""

_WHOLE_FIELDS = ("id", "budget", "revenue", "runtime", "vote_count")
_DECIMAL_FIELDS = ("popularity", "vote_average")
_NUMBERS = ", ".join(
    f"CASE WHEN regexp_full_match(r.{name}, '{pattern}') THEN try_cast(r.{name} AS {sql_type}) END AS {name}"
    for names, pattern, sql_type in (
        (_WHOLE_FIELDS, r"-?\d+(\.0+)?", "BIGINT"),
        (_DECIMAL_FIELDS, r"-?\d+(\.\d+)?", "DOUBLE"),
    )
    for name in names
)
_RECORD_SHAPE = """{
    "id": "VARCHAR", "title": "VARCHAR", "status": "VARCHAR", "release_date": "VARCHAR",
    "budget": "VARCHAR", "revenue": "VARCHAR", "runtime": "VARCHAR",
    "popularity": "VARCHAR", "vote_count": "VARCHAR", "vote_average": "VARCHAR",
    "tagline": "VARCHAR", "overview": "VARCHAR", "original_language": "VARCHAR",
    "belongs_to_collection": {"id": "BIGINT", "name": "VARCHAR"},
    "genres": [{"id": "BIGINT", "name": "VARCHAR"}],
    "production_companies": [{"id": "BIGINT", "name": "VARCHAR"}],
    "production_countries": [{"code": "VARCHAR", "name": "VARCHAR"}],
    "spoken_languages": [{"code": "VARCHAR", "name": "VARCHAR"}],
    "credits": {
        "cast": [{"id": "BIGINT", "name": "VARCHAR", "character_name": "VARCHAR"}],
        "crew": [{"id": "BIGINT", "name": "VARCHAR", "job": "VARCHAR", "department": "VARCHAR"}]
    },
    "adult": "BOOLEAN", "video": "BOOLEAN", "original_title": "VARCHAR", "imdb_id": "VARCHAR",
    "homepage": "VARCHAR", "poster_path": "VARCHAR", "backdrop_path": "VARCHAR"
}"""

# From a relation ``documents`` (document_id, payload), the readable ones as ``parsed``.
PARSED_DOCUMENTS = f"""
parsed AS (
    SELECT document_id, r.* REPLACE ({_NUMBERS})
    FROM (
        SELECT document_id, from_json(document, '{_RECORD_SHAPE}') AS r
        FROM (SELECT document_id, try_cast(payload AS JSON) AS document FROM documents)
        WHERE len(json_keys(document)) > 0
    )
)"""

# Each distinct requested id with its outcome, as ``landed``.
LANDED = """
tries AS (
    SELECT movie_id, requests, attempt, body,
        CASE
            WHEN status_code = 404 THEN 'not_found'
            WHEN status_code = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
                THEN if(len(json_keys(try_cast(body AS JSON))) > 0, 'fetched', 'empty')
        END AS outcome,
        CASE
            WHEN status_code IS DISTINCT FROM 429 THEN attempt
            WHEN regexp_full_match(retry_after, '[0-9]{1,9}') THEN try_cast(retry_after AS BIGINT)
            ELSE 1
        END AS wait
    FROM (SELECT movie_id, count(*) AS requests, unnest([1, 2, 3, 4, 5]) AS attempt FROM fetch_requests GROUP BY 1)
    LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (movie_id, attempt)
),
landed AS (
    SELECT movie_id, requests, coalesce(max(outcome), 'failed') AS outcome, count(*)::INT AS attempts,
        sum(if(outcome IS NULL, wait, 0))::BIGINT AS wait_seconds, max(body) FILTER (outcome = 'fetched') AS payload
    FROM (
        SELECT * FROM tries
        QUALIFY attempt <= coalesce(min(attempt) FILTER (outcome IS NOT NULL) OVER (PARTITION BY movie_id), 5)
    )
    GROUP BY ALL
)"""

FETCH_BY_KEY = f"""
WITH {LANDED}
SELECT request_id, movie_id, outcome, attempts, wait_seconds, payload FROM fetch_requests JOIN landed USING (movie_id)
"""

MISMATCHED_ANSWERS = f"""
WITH {LANDED}, documents AS (SELECT movie_id AS document_id, payload FROM landed), {PARSED_DOCUMENTS}
SELECT document_id AS movie_id, id AS delivered_id, title AS delivered_title
FROM parsed
WHERE id IS DISTINCT FROM document_id
"""

READ_NESTED_JSON = (
    f"WITH documents AS (FROM movie_documents), {PARSED_DOCUMENTS} SELECT * FROM parsed"
)

INGEST_RAW_SNAPSHOT = f"""
SELECT document_id, id, title, status, release_date, budget, revenue, runtime, popularity, vote_count, vote_average,
    belongs_to_collection.name AS collection_name, len(genres)::INT AS genre_count,
    len(credits."cast")::INT AS cast_size, len(credits.crew)::INT AS crew_size
FROM ({READ_NESTED_JSON})
"""

INFER_RECORD_SCHEMA = r"""
WITH nodes AS (
    SELECT document_id, replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
        CASE node.type
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            ELSE lower(node.type)
        END AS json_type
    FROM (SELECT document_id, try_cast(payload AS JSON) AS document FROM movie_documents), json_tree(document) AS node
    WHERE json_type(document) = 'OBJECT' AND node.fullkey <> '$'
),
types AS (
    SELECT path, list(DISTINCT json_type ORDER BY json_type) FILTER (json_type <> 'null') AS found FROM nodes GROUP BY 1
)
SELECT path, json_type, count(DISTINCT document_id) AS documents,
    CASE WHEN len(found) = 1 THEN found[1] WHEN found = ['double', 'integer'] THEN 'double' ELSE 'string' END
        AS inferred_type
FROM nodes JOIN types USING (path)
GROUP BY ALL
"""

SINK_PARQUET_RAW = "SELECT * FROM raw_movies"
