"""What the catalog queries return, stated in DuckDB SQL. The tests compare the two."""

from cinetally.sources.sql import PARSED_DOCUMENTS, READ_NESTED_JSON

_DIRECTOR = "list_filter(credits.crew, lambda c: c.job = 'Director')[1].name"
_PLACEHOLDERS = "('', ' ', 'No Data', 'N/A')"
_JOINED_NAMES = ", ".join(
    f"if({name} IS NULL, NULL, coalesce(list_aggr([e.name FOR e IN {name}], 'string_agg', ' | '), '')) AS {name}"
    for name in (
        "genres",
        "spoken_languages",
        "production_companies",
        "production_countries",
    )
)
_DISTINCT_NAMES = ", ".join(
    f"list_distinct([entry.name FOR entry IN {source} IF entry.name <> '']) AS {name}"
    for name, source in (
        ("actors", 'r.credits."cast"'),
        ("genre_list", "r.genres"),
        ("company_list", "r.production_companies"),
    )
)

CLEAN_COLUMNS = """
id, title, tagline, overview, release_date, genres, belongs_to_collection, original_language, spoken_languages,
production_companies, production_countries, budget_musd, revenue_musd, runtime, popularity, vote_count, vote_average,
"cast", cast_size, director, crew_size
"""

# From a relation ``records`` (raw fields, record_id, arrival): each record cleaned as ``flat``, each id's best
# as ``winners``, and the listed winners as ``movies``. ``budget`` and ``revenue`` are the known dollars.
CLEANING = rf"""
flat AS (
    SELECT record_id, arrival, id, title, status, original_language, popularity, vote_count,
        if(tagline IN {_PLACEHOLDERS}, NULL, tagline) AS tagline,
        if(overview IN {_PLACEHOLDERS}, NULL, overview) AS overview,
        try_cast(
            CASE
                WHEN regexp_full_match(trim(release_date), '\d\d\d\d') THEN trim(release_date) || '-1-1'
                WHEN regexp_full_match(trim(release_date), '\d\d\d\d-\d\d?') THEN trim(release_date) || '-1'
                ELSE regexp_extract(trim(release_date), '^(\d\d\d\d-\d\d?-\d\d?)([ T]\d\d?:\d\d[-+:.\dZ]*)?$', 1)
            END AS DATE
        ) AS release_date,
        {_JOINED_NAMES},
        belongs_to_collection.name AS belongs_to_collection,
        if(r.belongs_to_collection.name IS NULL, 'Standalone', 'Franchise') AS collection_status,
        nullif(budget, 0) AS budget, nullif(budget, 0) / 1e6 AS budget_musd,
        nullif(revenue, 0) AS revenue, nullif(revenue, 0) / 1e6 AS revenue_musd,
        (nullif(revenue, 0) - nullif(budget, 0)) / 1e6 AS profit_musd,
        if(budget > 0, nullif(revenue, 0) / budget, NULL) AS roi,
        nullif(runtime, 0)::DOUBLE AS runtime,
        if(vote_count = 0, NULL, vote_average) AS vote_average,
        [entry.name FOR entry IN credits."cast"] AS "cast",
        len(credits."cast")::INT AS cast_size, len(credits.crew)::INT AS crew_size, {_DIRECTOR} AS director,
        {_DISTINCT_NAMES}, r AS raw
    FROM records AS r
),
winners AS (
    SELECT *, title IS NOT NULL AND status IS NOT DISTINCT FROM 'Released' AS listed
    FROM flat
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY vote_count DESC NULLS LAST, arrival DESC) = 1
),
movies AS (SELECT * FROM winners WHERE listed)"""

WITH_MOVIES = (
    f"WITH records AS (SELECT *, record_id AS arrival FROM raw_movies), {CLEANING}"
)

_ALL_RECORDS = """
SELECT *, [0, record_id] AS arrival FROM raw_movies
UNION ALL BY NAME SELECT * EXCLUDE (batch_no), [1, record_id] AS arrival FROM movie_updates
"""
WITH_UPDATED_MOVIES = f"WITH records AS ({_ALL_RECORDS}), {CLEANING}"

CLEAN_CATALOG = f"{WITH_MOVIES} SELECT {CLEAN_COLUMNS} FROM movies"

CLEAN_JSON_DOCUMENTS = f"""
WITH documents AS (FROM movie_documents), {PARSED_DOCUMENTS},
records AS (SELECT *, document_id AS record_id, document_id AS arrival FROM parsed), {CLEANING}
SELECT {CLEAN_COLUMNS}, profit_musd, roi FROM movies
"""

FLATTEN_ARRAYS = f"""
SELECT * REPLACE (coalesce(list_aggr("cast", 'string_agg', ', '), '') AS "cast") FROM ({CLEAN_CATALOG})
"""

_TEXT_COLUMNS = (
    "title genres belongs_to_collection original_language spoken_languages "
    "production_companies production_countries cast director"
)
_EMPTY_AS_NULL = ", ".join(
    f"""nullif("{name}", '') AS "{name}" """ for name in _TEXT_COLUMNS.split()
)
EXPORT_CSV_PREVIEW = (
    f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM ({FLATTEN_ARRAYS}) ORDER BY id LIMIT 100"
)

MOVIE_KPIS = f"{WITH_MOVIES} SELECT id, title, release_date, revenue_musd, budget_musd, profit_musd, roi FROM movies"

RECORD_DISPOSITIONS = f"""
{WITH_MOVIES}
SELECT r.record_id, id, count(*) AS deliveries,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN r.record_id <> w.record_id THEN 'superseded'
        WHEN r.title IS NULL THEN 'null_title'
        WHEN r.status IS DISTINCT FROM 'Released' THEN 'not_released'
        ELSE 'kept'
    END AS disposition,
    w.record_id AS winner_record_id
FROM raw_movies AS r LEFT JOIN winners AS w USING (id)
GROUP BY ALL
"""

_FIELD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, count(*) - count(raw.{name}) AS missing, count(raw.{name}) - count({name}) AS nulled,
    count({name}) AS usable, count({name}) / nullif(count(*), 0) AS usable_share FROM movies"""
    for name in (
        "budget",
        "revenue",
        "runtime",
        "vote_average",
        "tagline",
        "overview",
        "release_date",
    )
)
FIELD_QUALITY_PROFILE = f"{WITH_MOVIES} {_FIELD_COUNTS}"

DUPLICATE_CONFLICTS = f"""
WITH field_values AS (
    SELECT DISTINCT id, record_id, vote_count,
        unnest(['title', 'status', 'release_date', 'budget', 'revenue', 'runtime', 'collection', 'director']) AS field,
        unnest([
            title, status, release_date, budget::TEXT, revenue::TEXT, runtime::TEXT,
            belongs_to_collection.name, {_DIRECTOR}
        ]) AS value
    FROM raw_movies
    WHERE id IS NOT NULL
)
SELECT id, field, count(*) AS records, count(DISTINCT [value]) AS distinct_values,
    count(*) FILTER (value IS NOT DISTINCT FROM winning) AS agreeing
FROM (
    SELECT *, first_value(value) OVER (PARTITION BY id, field ORDER BY vote_count DESC NULLS LAST, record_id DESC)
        AS winning
    FROM field_values
)
GROUP BY ALL
HAVING distinct_values > 1
"""

DOUBLE_ENTRIES = f"""
{WITH_MOVIES}
SELECT id, title, release_date, min(id) OVER film AS canonical_id, count(*) OVER film AS entries
FROM (
    SELECT *, translate(
        regexp_replace(trim(title, ' '), ' +', ' ', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS plain_title
    FROM movies
)
WHERE release_date IS NOT NULL AND plain_title <> ''
WINDOW film AS (PARTITION BY plain_title, release_date, director)
QUALIFY entries > 1
"""

SPLIT_FRANCHISES = f"""
{WITH_MOVIES},
names AS (
    SELECT raw.belongs_to_collection.id AS collection_id, belongs_to_collection AS name,
        count(*) AS movie_count, sum(revenue)::DOUBLE / 1e6 AS total_revenue
    FROM movies
    WHERE collection_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(name) OVER (PARTITION BY collection_id ORDER BY name IS NULL, movie_count DESC, name)
    AS usual_name, count(*) OVER (PARTITION BY collection_id) AS spellings
FROM names
QUALIFY spellings > 1
"""

IMPLAUSIBLE_VALUES = f"""
{WITH_MOVIES}
SELECT id, title, 'negative_budget' AS problem, budget_musd AS value FROM movies WHERE budget < 0
UNION ALL SELECT id, title, 'budget_typed_in_millions', budget_musd FROM movies WHERE budget BETWEEN 1 AND 999
UNION ALL SELECT id, title, 'negative_revenue', revenue_musd FROM movies WHERE revenue < 0
UNION ALL SELECT id, title, 'negative_runtime', runtime FROM movies WHERE runtime < 0
UNION ALL SELECT id, title, 'overlong_runtime', runtime FROM movies WHERE runtime > 600
"""

REFETCH_LIST = """
WITH latest AS (
    SELECT id AS movie_id, fetched_at AS last_fetched_at, status AS last_status FROM raw_movies
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
),
reasons AS (
    SELECT DISTINCT movie_id,
        CASE
            WHEN last_fetched_at IS NULL THEN 'missing'
            WHEN last_status IS DISTINCT FROM 'Released' THEN 'unreleased'
            WHEN last_fetched_at + INTERVAL 720 HOURS < (SELECT max(fetched_at) FROM raw_movies) THEN 'stale'
        END AS reason,
        last_fetched_at, last_status
    FROM fetch_requests LEFT JOIN latest USING (movie_id)
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

CATALOG_UPSERT = f"""
{WITH_UPDATED_MOVIES}
SELECT id,
    CASE
        WHEN was_listed IS NULL THEN 'inserted' WHEN NOT w.listed THEN 'deleted'
        WHEN w.arrival[1] = 1 THEN 'updated' ELSE 'unchanged'
    END AS change,
    w.record_id, m.title, m.vote_count, m.budget_musd, m.revenue_musd
FROM winners AS w
LEFT JOIN movies AS m USING (id)
LEFT JOIN ({WITH_MOVIES} SELECT id, true AS was_listed FROM movies) USING (id)
WHERE w.listed OR was_listed
"""

MOVIE_HISTORY = f"""
WITH states AS (
    SELECT DISTINCT id, fetched_at, arrival,
        struct_pack(title, status, budget, revenue, collection_name := belongs_to_collection.name) AS state
    FROM ({_ALL_RECORDS})
    WHERE id IS NOT NULL
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at, arrival) AS changed
    FROM states
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY fetched_at, arrival)::INT AS version FROM changes
),
versions AS (SELECT id, version, state, min(fetched_at) AS valid_from, count(*) AS records FROM numbered GROUP BY ALL)
SELECT id, version, state.*, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, records
FROM versions
"""

EXPORT_CREDITS = f"""
{WITH_MOVIES},
entries AS (
    SELECT id, 'cast' AS kind, position, person.id AS person_id, person.name, NULL AS job
    FROM (SELECT id, unnest(raw.credits."cast") AS person, unnest(range(1, cast_size + 1))::INT AS position FROM movies)
    UNION ALL
    SELECT id, 'crew', position, person.id, person.name, person.job
    FROM (SELECT id, unnest(raw.credits.crew) AS person, unnest(range(1, crew_size + 1))::INT AS position FROM movies)
)
SELECT *, position IS NOT DISTINCT FROM min(position) FILTER (job = 'Director') OVER (PARTITION BY id, kind)
    AS listed_director
FROM entries
"""

DROP_COLUMNS = """
SELECT * EXCLUDE (adult, video, original_title, imdb_id, homepage, poster_path, backdrop_path) FROM raw_movies
"""
SELECT_PRESENT = f"{WITH_MOVIES} SELECT {CLEAN_COLUMNS} FROM flat WHERE id IS NOT NULL"
REQUIRE_KEYS = """
SELECT record_id, id, title, status, vote_count FROM raw_movies WHERE id IS NOT NULL AND title IS NOT NULL
"""
FILTER_STATUS = (
    "SELECT record_id, id, title, vote_count FROM raw_movies WHERE status = 'Released'"
)
DEDUP_BY_KEY = (
    f"{WITH_MOVIES} SELECT record_id, id, title, status, vote_count FROM winners"
)
CAST_NUMERIC = f"""
SELECT document_id, id, budget, revenue, runtime, popularity, vote_count, vote_average FROM ({READ_NESTED_JSON})
"""
JOIN_NESTED_NAMES = f"""
{WITH_MOVIES} SELECT record_id, genres, spoken_languages, production_companies, production_countries FROM flat
"""
EXTRACT_STRUCT_FIELD = (
    f"{WITH_MOVIES} SELECT record_id, belongs_to_collection FROM flat"
)
PARSE_DATE = f"{WITH_MOVIES} SELECT record_id, release_date FROM flat"
ZERO_TO_NULL = f"{WITH_MOVIES} SELECT record_id, budget, revenue, runtime::BIGINT AS runtime FROM flat"
MASK_UNVOTED_RATING = (
    f"{WITH_MOVIES} SELECT record_id, vote_count, vote_average FROM flat"
)
SCALE_TO_MILLIONS = (
    f"{WITH_MOVIES} SELECT record_id, budget_musd, revenue_musd FROM flat"
)
PLACEHOLDER_TO_NULL = f"{WITH_MOVIES} SELECT record_id, tagline, overview FROM flat"
PLUCK_CAST_NAMES = f'{WITH_MOVIES} SELECT record_id, "cast" FROM flat'
ARRAY_SIZES = f"{WITH_MOVIES} SELECT record_id, cast_size, crew_size FROM flat"
FIRST_MATCHING_ELEMENT = f"{WITH_MOVIES} SELECT record_id, director FROM flat"

_MENTIONS = " UNION ".join(
    f"SELECT id, '{kind}' AS kind, entry.{key}::VARCHAR AS entity_key, nullif(entry.name, '') AS name "
    f"FROM (SELECT id, unnest({entries}) AS entry FROM movies) WHERE entry.{key} IS NOT NULL"
    for kind, entries, key in (
        ("collection", "[raw.belongs_to_collection]", "id"),
        ("genre", "raw.genres", "id"),
        ("company", "raw.production_companies", "id"),
        ("person", 'raw.credits."cast"', "id"),
        ("person", "raw.credits.crew", "id"),
        ("country", "raw.production_countries", "code"),
        ("language", "raw.spoken_languages", "code"),
    )
)
EXPORT_ENTITY_TABLES = f"""
{WITH_MOVIES},
mentions AS (SELECT *, count(name) OVER (PARTITION BY kind, entity_key, name) AS uses FROM ({_MENTIONS})),
entities AS (
    SELECT kind, entity_key, first(name ORDER BY uses DESC, name) AS name, count(DISTINCT name) AS spellings,
        count(DISTINCT id) AS movie_count
    FROM mentions GROUP BY kind, entity_key
)
SELECT kind, entity_key, name, spellings, greatest(count(name) OVER (PARTITION BY kind, name) - 1, 0) AS namesakes,
    movie_count
FROM entities
"""
