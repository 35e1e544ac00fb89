"""DuckDB reference queries that the tests compare against the pipeline outputs."""

from cinetally.analysis.sql import (
    FRANCHISE_REPORT,
    WITH_ACTOR_AND_DIRECTOR,
    WITH_GENRES,
    WITH_STAR,
)
from cinetally.catalog.sql import CLEANING, REFETCH_LIST, WITH_MOVIES
from cinetally.sources.sql import LANDED, PARSED_DOCUMENTS

_WITH_FETCHED_MOVIES = f"""
WITH {LANDED},
documents AS (SELECT movie_id AS document_id, payload FROM landed), {PARSED_DOCUMENTS},
records AS (SELECT *, document_id AS record_id, document_id AS arrival FROM parsed), {CLEANING}"""

CATALOG_BATCH_RUN = _WITH_FETCHED_MOVIES + FRANCHISE_REPORT

FULL_REPORT_RUN = f"""
{_WITH_FETCHED_MOVIES},
scores AS (
    SELECT unnest(['top_revenue', 'top_budget', 'top_profit', 'top_roi', 'top_rated', 'top_popularity']) AS section,
        id, title AS label,
        unnest([
            revenue_musd, budget_musd, profit_musd,
            if(budget_musd >= 10, roi, NULL), if(vote_count >= 10, vote_average, NULL), popularity
        ]) AS value
    FROM movies
),
contenders AS (
    SELECT * FROM scores WHERE value IS NOT NULL
    UNION ALL
    SELECT 'top_franchises', NULL, belongs_to_collection, sum(revenue)::DOUBLE / 1e6 FROM movies
    WHERE belongs_to_collection IS NOT NULL GROUP BY belongs_to_collection
    UNION ALL
    SELECT 'top_directors', NULL, director, sum(revenue)::DOUBLE / 1e6 FROM movies GROUP BY director
)
SELECT section,
    row_number() OVER (PARTITION BY section ORDER BY value DESC NULLS LAST, id, label NULLS FIRST) AS position,
    id, label, value
FROM contenders QUALIFY position <= 5
UNION ALL
SELECT 'search_actor_genres', row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id), id, title, vote_average
FROM movies WHERE {WITH_STAR} AND {WITH_GENRES}
UNION ALL
SELECT 'search_actor_director', row_number() OVER (ORDER BY runtime NULLS FIRST, id), id, title, runtime
FROM movies WHERE {WITH_ACTOR_AND_DIRECTOR}
UNION ALL
SELECT 'franchise_vs_standalone', row_number() OVER (ORDER BY collection_status),
    NULL, collection_status, avg(revenue_musd)
FROM movies GROUP BY collection_status
"""

CATALOG_REFRESH_RUN = f"""
WITH {LANDED},
due AS ({REFETCH_LIST}),
documents AS (SELECT movie_id AS document_id, payload FROM landed SEMI JOIN due USING (movie_id)), {PARSED_DOCUMENTS},
earlier AS ({WITH_MOVIES} SELECT id FROM movies),
records AS (
    SELECT *, [0, record_id] AS arrival FROM raw_movies
    UNION ALL BY NAME SELECT *, [1, 0] AS arrival FROM parsed WHERE id = document_id
), {CLEANING}
SELECT movie_id, reason,
    if(outcome = 'fetched' AND parsed.id IS DISTINCT FROM movie_id, 'mismatched', outcome) AS outcome,
    CASE
        WHEN movies.id IS NULL THEN if(earlier.id IS NULL, 'absent', 'deleted')
        WHEN earlier.id IS NULL THEN 'inserted'
        ELSE if(arrival[1] = 1, 'updated', 'unchanged')
    END AS change,
    movies.title, movies.vote_count, budget_musd, revenue_musd
FROM due
JOIN landed USING (movie_id)
LEFT JOIN parsed ON document_id = movie_id
LEFT JOIN earlier ON earlier.id = movie_id
LEFT JOIN movies ON movies.id = movie_id
"""
