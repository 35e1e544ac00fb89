"""Explicit schemas for movie records and the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_RECORD_FIELDS = {
    "id": _LONG,
    "title": _TEXT,
    "status": _TEXT,
    "release_date": _TEXT,
    "budget": _LONG,
    "revenue": _LONG,
    "runtime": _LONG,
    "popularity": _DOUBLE,
    "vote_count": _LONG,
    "vote_average": _DOUBLE,
    "tagline": _TEXT,
    "overview": _TEXT,
    "original_language": _TEXT,
    "belongs_to_collection": _struct(id=_LONG, name=_TEXT),
    "genres": ArrayType(_struct(id=_LONG, name=_TEXT)),
    "production_companies": ArrayType(_struct(id=_LONG, name=_TEXT)),
    "production_countries": ArrayType(_struct(code=_TEXT, name=_TEXT)),
    "spoken_languages": ArrayType(_struct(code=_TEXT, name=_TEXT)),
    "credits": _struct(
        cast=ArrayType(_struct(id=_LONG, name=_TEXT, character_name=_TEXT)),
        crew=ArrayType(_struct(id=_LONG, name=_TEXT, job=_TEXT, department=_TEXT)),
    ),
    "adult": _FLAG,
    "video": _FLAG,
    "original_title": _TEXT,
    "imdb_id": _TEXT,
    "homepage": _TEXT,
    "poster_path": _TEXT,
    "backdrop_path": _TEXT,
}

MOVIE_RECORD = _struct(**_RECORD_FIELDS)

TABLES = {
    "raw_movies": _struct(record_id=_LONG, fetched_at=_TIME, **_RECORD_FIELDS),
    "movie_updates": _struct(
        record_id=_LONG, batch_no=_INT, fetched_at=_TIME, **_RECORD_FIELDS
    ),
    "movie_documents": _struct(document_id=_LONG, fetched_at=_TIME, payload=_TEXT),
    "fetch_requests": _struct(request_id=_LONG, movie_id=_LONG),
    "api_responses": _struct(
        movie_id=_LONG,
        attempt=_INT,
        responded_at=_TIME,
        status_code=_INT,
        retry_after=_TEXT,
        body=_TEXT,
    ),
    "saved_searches": _struct(
        search_id=_LONG,
        actor=_TEXT,
        director=_TEXT,
        genres=ArrayType(_TEXT),
        exact_genres=_FLAG,
    ),
    "ranking_specs": _struct(
        spec_id=_LONG,
        score_col=_TEXT,
        top_n=_INT,
        lowest_first=_FLAG,
        min_budget=_DOUBLE,
        min_votes=_LONG,
    ),
}
