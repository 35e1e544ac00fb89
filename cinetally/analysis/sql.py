"""What the analysis queries return, stated in DuckDB SQL. The tests compare the two.

Queries that sample, sketch or iterate have no exact statement and are tested against their error bounds.
"""

from cinetally.catalog.sql import MOVIE_KPIS, WITH_MOVIES

_RANKING = WITH_MOVIES + """
SELECT row_number() OVER (ORDER BY {score} {direction}, id)::INT AS position,
    id, title, release_date, budget_musd, revenue_musd, profit_musd, roi, vote_count, vote_average, popularity
FROM movies
WHERE {score} IS NOT NULL AND {condition}
ORDER BY position
LIMIT {n}
"""
TOP_REVENUE = _RANKING.format(score="revenue", direction="DESC", condition="true", n=5)
TOP_BUDGET = _RANKING.format(score="budget", direction="DESC", condition="true", n=5)
TOP_PROFIT = _RANKING.format(
    score="revenue - budget", direction="DESC", condition="true", n=5
)
TOP_ROI = _RANKING.format(
    score="roi", direction="DESC", condition="budget_musd >= 10", n=5
)
TOP_RATED = _RANKING.format(
    score="vote_average", direction="DESC", condition="vote_count >= 10", n=5
)
TOP_POPULARITY = _RANKING.format(
    score="popularity", direction="DESC", condition="true", n=5
)
BIGGEST_LOSSES = _RANKING.format(
    score="revenue - budget", direction="ASC", condition="true", n=10
)
RANK_BY_SCORE = _RANKING.format(
    score="vote_average", direction="ASC", condition="vote_count >= 10", n=10
)

TOP_WEIGHTED_RATINGS = f"""
{WITH_MOVIES},
weighted AS (
    SELECT *, (vote_count * vote_average + 100 * avg(vote_average) OVER ()) / (vote_count + 100) AS weighted_rating
    FROM movies
    WHERE vote_count > 0 AND vote_average IS NOT NULL
)
SELECT row_number() OVER (ORDER BY weighted_rating DESC, id)::INT AS position, id, title, release_date,
    budget_musd, revenue_musd, profit_musd, roi, vote_count, vote_average, popularity, weighted_rating
FROM weighted
ORDER BY position
LIMIT 10
"""

RANK_BY_SPECS = f"""
{WITH_MOVIES},
scores AS (
    SELECT id, title, budget_musd, vote_count,
        unnest([
            'revenue_musd', 'budget_musd', 'profit_musd', 'roi', 'vote_average', 'popularity', 'vote_count', 'runtime'
        ]) AS score_col,
        unnest([revenue_musd, budget_musd, profit_musd, roi, vote_average, popularity, vote_count, runtime]) AS score
    FROM movies
)
SELECT spec_id, row_number() OVER (PARTITION BY spec_id ORDER BY if(lowest_first, score, -score), id)::INT AS position,
    id, title, score
FROM scores JOIN ranking_specs USING (score_col)
WHERE score IS NOT NULL
    AND (min_budget IS NULL OR budget_musd >= min_budget)
    AND (min_votes IS NULL OR vote_count >= min_votes)
QUALIFY position <= coalesce(top_n, 10)
"""

_RANKS = ", ".join(
    f"if({score} IS NULL, NULL, rank() OVER (ORDER BY {score} DESC NULLS LAST)) AS {score}_rank"
    for score in ("revenue", "profit", "rating", "popularity")
)
MOVIE_STANDINGS = f"""
{WITH_MOVIES}
SELECT id, {_RANKS}
FROM (SELECT *, revenue - budget AS profit, if(vote_count >= 10, vote_average, NULL) AS rating FROM movies)
"""

WITH_STAR = """list_contains("cast", 'Orvell Tazmuir')"""
WITH_GENRES = "contains(genres, 'Science Fiction') AND contains(genres, 'Action')"
WITH_ACTOR_AND_DIRECTOR = (
    """list_contains("cast", 'Ysmeny Quorrith') AND director = 'Dravik Osselune'"""
)

SEARCH_ACTOR_GENRES = f"""
{WITH_MOVIES}
SELECT id, title, vote_average, genres, release_date FROM movies
WHERE {WITH_STAR} AND {WITH_GENRES}
ORDER BY vote_average DESC NULLS LAST, id
"""

SEARCH_ACTOR_DIRECTOR = f"""
{WITH_MOVIES}
SELECT id, title, director, runtime, release_date FROM movies
WHERE {WITH_ACTOR_AND_DIRECTOR}
ORDER BY runtime NULLS FIRST, id
"""

SAVED_SEARCH_MATCHES = f"""
{WITH_MOVIES}
SELECT search_id, id, title, vote_average, runtime
FROM (SELECT *, [entry.name FOR entry IN raw.genres] AS names FROM movies) AS m
JOIN saved_searches AS s
    ON (s.actor IS NULL OR list_contains(m."cast", s.actor))
    AND (s.director IS NULL OR m.director = s.director)
WHERE coalesce(len([
    term FOR term IN s.genres
    IF term IS NOT NULL AND if(exact_genres, list_contains(names, term), contains(m.genres, term)) IS NOT TRUE
]), 0) = 0
"""

MONEY_TOTALS = "sum(budget)::DOUBLE / 1e6 AS total_budget, sum(revenue)::DOUBLE / 1e6 AS total_revenue"
_REVENUE_AND_RATING = (
    "sum(revenue)::DOUBLE / 1e6 AS total_revenue, avg(vote_average) AS avg_rating"
)

FRANCHISE_REPORT = """
SELECT belongs_to_collection, count(*) AS movie_count,
    sum(budget)::DOUBLE / 1e6 AS total_budget, avg(budget::DOUBLE) / 1e6 AS avg_budget,
    sum(revenue)::DOUBLE / 1e6 AS total_revenue, avg(revenue::DOUBLE) / 1e6 AS avg_revenue,
    avg(vote_average) AS avg_rating, avg(popularity) AS avg_popularity
FROM movies
WHERE belongs_to_collection IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, belongs_to_collection
"""
FRANCHISE_PERFORMANCE = WITH_MOVIES + FRANCHISE_REPORT

DIRECTOR_PERFORMANCE = f"""
{WITH_MOVIES}
SELECT director, count(*) AS movies_directed, {MONEY_TOTALS}, avg(vote_average) AS avg_rating
FROM movies
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, director NULLS FIRST
"""

_LEADING = """
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, {name} NULLS FIRST)::INT AS position,
    {name}, total_revenue, avg_rating
FROM ({report})
ORDER BY position
LIMIT {n}
"""
TOP_FRANCHISES = _LEADING.format(
    name="belongs_to_collection", report=FRANCHISE_PERFORMANCE, n=10
)
TOP_DIRECTORS = _LEADING.format(name="director", report=DIRECTOR_PERFORMANCE, n=5)

MEDIAN_ROI = f"{WITH_MOVIES} SELECT collection_status, quantile_disc(roi, 0.5) AS median_roi FROM movies GROUP BY ALL"

FRANCHISE_METRICS_LONG = f"""
{WITH_MOVIES}
SELECT collection_status, unnest(['revenue_musd', 'budget_musd', 'vote_average', 'median_roi']) AS metric,
    unnest([avg(revenue_musd), avg(budget_musd), avg(vote_average), quantile_disc(roi, 0.5)]) AS value
FROM movies
GROUP BY collection_status
"""

FRANCHISE_INSTALLMENTS = f"""
{WITH_MOVIES}
SELECT id, belongs_to_collection, row_number() OVER series::INT AS installment, release_date,
    (release_date - lag(release_date) OVER series)::INT AS days_since_previous, revenue_musd,
    if(lag(revenue) OVER series > 0, revenue_musd / lag(revenue_musd) OVER series, NULL) AS revenue_ratio,
    (sum(revenue) OVER series)::DOUBLE / 1e6 AS running_revenue
FROM movies
WHERE belongs_to_collection IS NOT NULL AND release_date IS NOT NULL
WINDOW series AS (PARTITION BY belongs_to_collection ORDER BY release_date, id)
"""

BUDGET_BAND_RETURNS = f"""
{WITH_MOVIES}
SELECT list_max([edge FOR edge IN [0, 1, 10, 50, 100] IF edge <= budget_musd]) AS band_from_musd, collection_status,
    count(*) AS movie_count, avg((revenue >= budget)::INT) AS break_even_share,
    sum(revenue) / sum(budget) AS pooled_roi, quantile_disc(roi, 0.5) AS median_roi
FROM movies
WHERE roi IS NOT NULL
GROUP BY 1, 2
"""

# One row per movie and distinct actor, as ``roles``.
WITH_ROLES = f"""{WITH_MOVIES},
roles AS (SELECT id, director, revenue, vote_average, "cast"[1] AS lead, unnest(actors) AS actor FROM movies)"""

ACTOR_PERFORMANCE = f"""
{WITH_ROLES}
SELECT actor, count(*) AS movie_count, count(*) FILTER (actor = lead) AS lead_count,
    count(DISTINCT director) AS director_count, {_REVENUE_AND_RATING}
FROM roles
GROUP BY ALL
"""

ACTOR_DIRECTOR_PAIRS = f"""
{WITH_ROLES}
SELECT actor, director, count(*) AS movie_count, {_REVENUE_AND_RATING}
FROM roles
WHERE director IS NOT NULL
GROUP BY ALL
HAVING movie_count >= 2
"""

COMPANY_PERFORMANCE = f"""
{WITH_MOVIES}
SELECT company, count(*) AS movie_count, {MONEY_TOTALS},
    sum(revenue_musd / len(company_list)) AS shared_revenue, avg(vote_average) AS avg_rating
FROM (SELECT *, unnest(company_list) AS company FROM movies)
GROUP BY ALL
"""

MARKET_PERFORMANCE = f"""
{WITH_MOVIES},
markets AS (
    SELECT id, 'original_language' AS dimension, original_language AS market FROM movies
    UNION SELECT id, 'spoken_language', unnest(raw.spoken_languages).name FROM movies
    UNION SELECT id, 'production_country', unnest(raw.production_countries).name FROM movies
)
SELECT dimension, market, count(*) AS movie_count, {MONEY_TOTALS},
    sum(revenue) FILTER (roi IS NOT NULL) / sum(budget) FILTER (roi IS NOT NULL) AS pooled_roi,
    avg(vote_average) AS avg_rating
FROM markets JOIN movies USING (id)
WHERE market <> ''
GROUP BY ALL
"""

SPLIT_EXPLODE_TAGS = f"""
{WITH_MOVIES} SELECT * FROM (SELECT id, unnest(string_split(genres, ' | ')) AS genre, roi FROM movies) WHERE genre <> ''
"""

ROI_BY_GENRE = f"""
SELECT genre, avg(roi) AS avg_roi FROM ({SPLIT_EXPLODE_TAGS}) GROUP BY ALL ORDER BY avg_roi DESC NULLS LAST, genre
"""

# One row per movie and distinct genre, as ``in_genre``.
WITH_GENRE_ROWS = f"""{WITH_MOVIES},
in_genre AS (SELECT *, year(release_date)::INT AS year, unnest(genre_list) AS genre FROM movies)"""

TOP_MOVIES_PER_GENRE_YEAR = f"""
{WITH_GENRE_ROWS}
SELECT genre, year, row_number() OVER (PARTITION BY genre, year ORDER BY revenue DESC, id)::INT AS position,
    id, title, revenue_musd
FROM in_genre
WHERE year IS NOT NULL AND revenue IS NOT NULL
QUALIFY position <= 5
"""

GENRE_YEAR_TOTALS = f"""
{WITH_GENRE_ROWS},
counted AS (
    SELECT 'genre_year' AS level, genre, year, budget, revenue FROM in_genre WHERE year IS NOT NULL
    UNION ALL SELECT 'genre', genre, NULL, budget, revenue FROM in_genre
    UNION ALL SELECT 'year', NULL, year(release_date)::INT, budget, revenue FROM movies WHERE release_date IS NOT NULL
    UNION ALL SELECT 'all', NULL, NULL, budget, revenue FROM movies
)
SELECT level, genre, year, count(*) AS movie_count, {MONEY_TOTALS} FROM counted GROUP BY ALL
"""

_WITH_YEARS = f"""{WITH_MOVIES},
years AS (
    SELECT year(release_date)::INT AS year, count(*) AS movie_count,
        coalesce(sum(revenue), 0)::DOUBLE / 1e6 AS revenue_musd
    FROM movies
    WHERE release_date IS NOT NULL
    GROUP BY ALL
)"""

YEARLY_REVENUE = f"{_WITH_YEARS} SELECT year, revenue_musd FROM years ORDER BY year"

YEARLY_GROWTH = f"""
{_WITH_YEARS},
filled AS (
    SELECT year, coalesce(movie_count, 0) AS movie_count, coalesce(revenue_musd, 0) AS revenue_musd
    FROM (SELECT unnest(range(min(year), max(year) + 1))::INT AS year FROM years) LEFT JOIN years USING (year)
)
SELECT *,
    if(lag(revenue_musd) OVER timeline > 0, revenue_musd / lag(revenue_musd) OVER timeline, NULL) AS growth_factor,
    avg(revenue_musd) OVER (ORDER BY year ROWS 4 PRECEDING) AS moving_avg_musd,
    sum(revenue_musd) OVER timeline AS running_musd
FROM filled
WINDOW timeline AS (ORDER BY year)
"""

POINTS_REVENUE_BUDGET = f"""
{WITH_MOVIES} SELECT id, budget_musd, revenue_musd FROM movies WHERE budget IS NOT NULL AND revenue IS NOT NULL
"""

POINTS_POPULARITY_RATING = f"""
{WITH_MOVIES}
SELECT id, vote_average, popularity, vote_count FROM movies WHERE vote_average IS NOT NULL AND popularity IS NOT NULL
"""

SCATTER_DENSITY = f"""
{WITH_MOVIES},
cells AS (
    SELECT 'revenue_budget' AS chart, floor(budget_musd / 10) * 10 AS x_from, floor(revenue_musd / 10) * 10 AS y_from,
        vote_count
    FROM movies
    UNION ALL SELECT 'popularity_rating', floor(vote_average * 2) / 2 + 0, floor(popularity) + 0, vote_count FROM movies
)
SELECT chart, x_from, y_from, count(*) AS movie_count, sum(coalesce(vote_count, 0))::BIGINT AS total_votes
FROM cells
WHERE x_from IS NOT NULL AND y_from IS NOT NULL
GROUP BY ALL
"""

_METRICS = (
    "budget_musd",
    "revenue_musd",
    "runtime",
    "popularity",
    "vote_count",
    "vote_average",
)
METRIC_CORRELATIONS = WITH_MOVIES + " UNION ALL ".join(
    f""" SELECT '{a}' AS metric_a, '{b}' AS metric_b, count(*) AS pair_count,
    if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS correlation
    FROM movies WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for place, a in enumerate(_METRICS, 1)
    for b in _METRICS[place:]
)

_LINE = """
if(count(DISTINCT budget_musd) > 1, regr_slope(revenue_musd, budget_musd), NULL) AS slope,
if(count(DISTINCT budget_musd) > 1, regr_intercept(revenue_musd, budget_musd), NULL) AS intercept,
count(*) AS pair_count
"""
REVENUE_BUDGET_FIT = f"SELECT {_LINE} FROM ({POINTS_REVENUE_BUDGET})"

GENRE_FIT_OUTLIERS = f"""
{WITH_GENRE_ROWS},
points AS (SELECT * FROM in_genre WHERE budget IS NOT NULL AND revenue IS NOT NULL),
residuals AS (
    SELECT *, revenue_musd - (intercept + slope * budget_musd) AS residual_musd, unnest(['over', 'under']) AS side
    FROM points JOIN (SELECT genre, {_LINE} FROM points GROUP BY genre) USING (genre)
    WHERE pair_count >= 10 AND slope IS NOT NULL
)
SELECT genre, side,
    row_number() OVER (PARTITION BY genre, side ORDER BY if(side = 'over', -1, 1) * residual_musd, id)::INT AS position,
    id, title, residual_musd, slope, intercept
FROM residuals
QUALIFY position <= 5
"""

KPI_PROFIT = (
    f"{WITH_MOVIES} SELECT id, revenue_musd, budget_musd, profit_musd FROM movies"
)
KPI_ROI = f"{WITH_MOVIES} SELECT id, revenue_musd, budget_musd, roi FROM movies"
PREVIEW_ROWS = f"{MOVIE_KPIS} ORDER BY id LIMIT 5"
FILTER_THRESHOLDS = f"""
{WITH_MOVIES} SELECT id, title, budget_musd, vote_count FROM movies WHERE budget_musd >= 10 AND vote_count >= 10
"""
FILTER_ARRAY_MEMBER = (
    f"{WITH_MOVIES} SELECT id, title, release_date FROM movies WHERE {WITH_STAR}"
)
FILTER_ALL_TAGS = (
    f"{WITH_MOVIES} SELECT id, title, genres FROM movies WHERE {WITH_GENRES}"
)
FILTER_MEMBER_AND_EQUAL = f"{WITH_MOVIES} SELECT id, title, director FROM movies WHERE {WITH_ACTOR_AND_DIRECTOR}"
FILTER_NOT_NULL = f"""
{WITH_MOVIES} SELECT id, title, belongs_to_collection FROM movies WHERE belongs_to_collection IS NOT NULL
"""
LABEL_PRESENCE = (
    f"{WITH_MOVIES} SELECT id, belongs_to_collection, collection_status FROM movies"
)
EXTRACT_YEAR = f"{WITH_MOVIES} SELECT id, release_date, year(release_date)::INT AS year FROM movies"

SEARCH_BY_WORDS = rf"""
{WITH_MOVIES},
uses AS (
    SELECT id, title,
        lower(unnest(regexp_extract_all(concat_ws(' ', title, tagline, overview), '[\p{{L}}\p{{Nd}}]+'))) AS word
    FROM movies
),
counts AS (
    SELECT id, title, word, count(*) AS f,
        sum(count(*)) OVER (PARTITION BY id) AS length, count(*) OVER (PARTITION BY word) AS holders
    FROM uses GROUP BY id, title, word
),
totals AS (SELECT count(*) AS n, (SELECT count(*) FROM uses) / count(*) AS mean_length FROM movies)
SELECT id, title, count(*)::INT AS matched_words,
    sum(ln(1 + (n - holders + 0.5) / (holders + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length)))
        AS score
FROM counts, totals
WHERE word IN ('the', 'detective', 'heist', 'café')
GROUP BY ALL
"""

TALENT_TRACK_RECORD = f"""
{WITH_MOVIES},
dated AS (SELECT id, release_date, director, revenue, actors FROM movies WHERE release_date IS NOT NULL),
roles AS (SELECT id, release_date, revenue, unnest(actors) AS actor FROM dated),
careers AS (
    SELECT now.id, now.actor, count(past.id) AS movies, sum(past.revenue) AS gross
    FROM roles AS now LEFT JOIN roles AS past ON past.actor = now.actor AND past.release_date < now.release_date
    GROUP BY ALL
),
casts AS (
    SELECT id, count(*) FILTER (movies = 0) AS debuts, max(gross)::DOUBLE / 1e6 AS top_actor_gross,
        first(actor ORDER BY gross DESC, actor) FILTER (gross IS NOT NULL) AS top_actor
    FROM careers GROUP BY id
)
SELECT now.id, now.release_date, now.director, count(past.id) AS director_movies,
    avg(past.revenue) / 1e6 AS director_avg_revenue, coalesce(debuts, 0) AS debut_actors, top_actor, top_actor_gross
FROM dated AS now
LEFT JOIN dated AS past ON past.director = now.director AND past.release_date < now.release_date
LEFT JOIN casts ON casts.id = now.id
GROUP BY ALL
"""

WEEKLY_BOX_OFFICE = """
WITH readings AS (
    SELECT date_trunc('week', fetched_at)::DATE AS week_start, id, title, revenue::HUGEINT AS revenue
    FROM (SELECT *, 0 AS source FROM raw_movies UNION ALL BY NAME SELECT *, 1 AS source FROM movie_updates)
    WHERE id IS NOT NULL AND title IS NOT NULL AND status = 'Released' AND revenue > 0
    QUALIFY row_number() OVER (PARTITION BY id, week_start ORDER BY fetched_at DESC, source DESC, record_id DESC) = 1
),
gains AS (
    SELECT *, ((week_start - lag(week_start) OVER own) // 7)::INT AS weeks, revenue - lag(revenue) OVER own AS gain
    FROM readings WINDOW own AS (PARTITION BY id ORDER BY week_start) QUALIFY weeks IS NOT NULL
)
SELECT week_start, id, title, revenue / 1e6 AS revenue_musd, weeks, gain / 1e6 AS gain_musd,
    gain / 1e6 / weeks AS weekly_gain_musd,
    1 + (SELECT count(*) FROM gains AS b WHERE b.week_start = a.week_start AND b.gain * a.weeks > a.gain * b.weeks)
        AS week_rank
FROM gains AS a
"""
