"""Full-text search over movie titles, taglines and overviews, ranked by BM25."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.columns import existing_columns
from cinetally.workspace import materialize

# k1 controls term frequency saturation; b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def search_by_words(movies: DataFrame, query: str) -> DataFrame:
    """Return movies matching any ``query`` term, with a ``matched_words`` count, by ``score`` descending then id.

    Tokens are lowercased runs of letters and decimal digits, with no stop word removal or stemming. The text is
    scanned once, and only each movie's document length and query term frequencies are retained.
    """
    terms = sorted(
        set(movies.sparkSession.range(1).select(_tokenize(F.lit(query))).first()[0])
    )
    doc_length = F.size("words")
    counts = F.array(
        *[doc_length - F.size(F.array_remove("words", term)) for term in terms]
    ).cast("array<int>")
    text = F.concat_ws(" ", *existing_columns(movies, ["title", "tagline", "overview"]))
    doc_stats = materialize(
        movies.withColumn("words", _tokenize(text)).select(
            "id", "title", doc_length.alias("length"), counts.alias("counts")
        )
    )
    term_freqs = [F.col("counts")[i] for i in range(len(terms))]
    movie_count, avg_doc_length, *doc_freqs = doc_stats.agg(
        F.count("*"), F.avg("length"), *[F.count_if(tf > 0) for tf in term_freqs]
    ).first()

    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / (avg_doc_length or 1)
    )
    idfs = [
        math.log1p((movie_count - doc_freq + 0.5) / (doc_freq + 0.5))
        for doc_freq in doc_freqs
    ]
    term_scores = [
        idf * (BM25_K1 + 1) * tf / (tf + length_norm)
        for idf, tf in zip(idfs, term_freqs)
    ]
    match_count = F.size(F.array_remove("counts", 0))
    return (
        doc_stats.where(match_count > 0)
        .select(
            "id",
            "title",
            match_count.alias("matched_words"),
            sum(term_scores, F.lit(0.0)).alias("score"),
        )
        .orderBy(F.desc("score"), "id")
    )


def _tokenize(text: Column) -> Column:
    """Extract tokens, then lowercase them. Lowercasing first can add a combining mark that would split a token."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)
