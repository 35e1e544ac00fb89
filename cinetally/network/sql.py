"""Brute-force DuckDB SQL reference implementations of the network queries, used by tests to verify the results."""

from cinetally.analysis.sql import WITH_ROLES

_WITH_LINKS = f"""{WITH_ROLES.replace("WITH", "WITH RECURSIVE", 1)},
links AS (
    SELECT a.actor, b.actor AS costar, min(id) AS movie FROM roles AS a JOIN roles AS b USING (id) GROUP BY ALL
)"""

COSTAR_PAIRS = f"""
{WITH_ROLES}
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS movie_count, sum(a.revenue)::DOUBLE / 1e6 AS total_revenue
FROM roles AS a JOIN roles AS b ON a.id = b.id AND a.actor < b.actor
GROUP BY ALL
HAVING movie_count >= 2
"""

SIMILAR_CASTS = f"""
{WITH_ROLES},
shared AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS shared_actors
    FROM roles AS a JOIN roles AS b ON a.actor = b.actor AND a.id < b.id
    GROUP BY ALL
),
casts AS (SELECT id, len(actors) AS size, belongs_to_collection AS collection FROM movies WHERE len(actors) >= 4)
SELECT id_a, id_b, shared_actors, shared_actors / (a.size + b.size - shared_actors) AS similarity,
    coalesce(a.collection = b.collection, false) AS same_collection
FROM shared JOIN casts AS a ON a.id = id_a JOIN casts AS b ON b.id = id_b
WHERE 2 * shared_actors >= a.size + b.size - shared_actors
"""

COSTAR_COMPONENTS = f"""
{_WITH_LINKS},
labels (actor, component) USING KEY (actor) AS (
    SELECT DISTINCT actor, actor FROM roles
    UNION ALL
    SELECT costar, min(changed.component)
    FROM labels AS changed
    JOIN links ON links.actor = changed.actor
    JOIN recurring.labels AS known ON known.actor = costar
    WHERE changed.component < known.component
    GROUP BY costar
)
SELECT actor, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

ACTOR_SEPARATION = f"""
{_WITH_LINKS},
reached (actor, distance, via_movie_id) USING KEY (actor) AS (
    SELECT 'Orvell Tazmuir', 0, NULL::BIGINT
    UNION ALL
    SELECT costar, min(distance) + 1, min(movie)
    FROM reached JOIN links USING (actor)
    WHERE costar NOT IN (SELECT actor FROM recurring.reached)
    GROUP BY costar
)
SELECT actor, distance, via_movie_id FROM (SELECT DISTINCT actor FROM roles) LEFT JOIN reached USING (actor)
"""

ACTOR_INFLUENCE = f"""
{_WITH_LINKS},
people AS (SELECT actor, count(*) AS movie_count, count(*) OVER () AS total FROM roles GROUP BY actor),
flows AS (
    SELECT a.actor, b.actor AS costar, total, sum(1 / movie_count / len(actors)) AS share
    FROM roles AS a JOIN roles AS b USING (id) JOIN movies USING (id) JOIN people ON people.actor = a.actor
    GROUP BY ALL
),
scores (iteration, actor, score) AS (
    SELECT 0, actor, 1 / total FROM people
    UNION ALL
    SELECT iteration + 1, costar, 0.15 / total + 0.85 * sum(score * share)
    FROM scores JOIN flows USING (actor)
    WHERE iteration < 20
    GROUP BY iteration, costar, total
)
SELECT actor, movie_count, score FROM scores JOIN people USING (actor) WHERE iteration = 20
"""
