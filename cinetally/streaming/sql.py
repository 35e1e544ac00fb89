"""What the streaming queries hold once they have caught up, stated in DuckDB SQL. The tests compare the two."""

from cinetally.analysis.sql import MONEY_TOTALS
from cinetally.catalog.sql import CLEAN_CATALOG, WITH_UPDATED_MOVIES
from cinetally.sources.sql import PARSED_DOCUMENTS

STREAM_INGEST_DOCUMENTS = f"""
WITH documents AS (SELECT DISTINCT * FROM movie_documents), {PARSED_DOCUMENTS}
SELECT d.document_id, if(p.document_id IS NULL, 'quarantined', 'accepted') AS outcome, fetched_at::DATE AS fetch_date,
    id, title, status, vote_count
FROM documents AS d LEFT JOIN parsed AS p ON p.document_id = d.document_id
"""

STREAM_CLEAN_CATALOG = CLEAN_CATALOG

STREAM_FRANCHISE_TOTALS = f"""
{WITH_UPDATED_MOVIES}
SELECT belongs_to_collection, count(*) AS movie_count, {MONEY_TOTALS}, avg(vote_average) AS avg_rating
FROM movies
WHERE belongs_to_collection IS NOT NULL
GROUP BY ALL
"""

STREAM_DAILY_POPULARITY = """
WITH readings AS (
    SELECT fetched_at::DATE AS fetch_date, id, title, popularity
    FROM movie_updates
    WHERE id IS NOT NULL AND title IS NOT NULL AND popularity IS NOT NULL AND status = 'Released'
    QUALIFY row_number() OVER (PARTITION BY fetch_date, id ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT fetch_date, row_number() OVER (PARTITION BY fetch_date ORDER BY popularity DESC, id)::INT AS position,
    id, title, popularity
FROM readings
QUALIFY position <= 5
"""

STREAM_NEW_RELEASES = """
WITH past AS (
    SELECT id, bool_or(status IS NOT DISTINCT FROM 'Released') AS was_released,
        first(status ORDER BY fetched_at DESC, record_id DESC) AS previous_status
    FROM raw_movies
    GROUP BY id
)
SELECT id, title, fetched_at AS seen_at, was_released IS NOT NULL AS known_before, previous_status
FROM movie_updates LEFT JOIN past USING (id)
WHERE id IS NOT NULL AND status = 'Released' AND was_released IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, record_id) = 1
"""

STREAM_FETCH_HEALTH = """
SELECT date_trunc('hour', responded_at) AS hour_start, count(*) AS answers,
    count(*) FILTER (status_code = 200) AS ok,
    count(*) FILTER (status_code = 404) AS not_found,
    count(*) FILTER (status_code = 429) AS rate_limited,
    count(*) FILTER (status_code IS NULL) AS network_errors,
    count(*) FILTER (status_code NOT IN (200, 404, 429)) AS other_errors,
    count(*) FILTER (attempt > 1) AS retries
FROM (SELECT DISTINCT movie_id, attempt, responded_at, status_code FROM api_responses)
GROUP BY ALL
"""
