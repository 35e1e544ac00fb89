"""Analytics on the clean catalog: rankings, searches, aggregate reports, trends and chart data.

Every function takes the movies as a DataFrame, from ``catalog.movies.prepare_movies`` or from a
stored clean table passed through ``catalog.cleaning.add_kpis``. Sums and means ignore nulls.
"""
