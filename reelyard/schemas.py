"""Schemas for the inputs and for the intermediate records passed between jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
TEXT_ARRAY = ArrayType(TEXT)


def struct(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one field per keyword argument."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in field_types.items()
    ]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


UPCOMING = struct(
    movie_title=TEXT,
    movie_imdb_link=TEXT,
    director_name=TEXT,
    actor_1_name=TEXT,
    actor_2_name=TEXT,
    actor_3_name=TEXT,
    genres=TEXT,
    language=TEXT,
    country=TEXT,
    color=TEXT,
    content_rating=TEXT,
    duration=INT,
    title_year=INT,
    director_facebook_likes=INT,
    actor_1_facebook_likes=INT,
    actor_2_facebook_likes=INT,
    actor_3_facebook_likes=INT,
    cast_total_facebook_likes=INT,
    movie_facebook_likes=INT,
    budget=BIGINT,
    aspect_ratio=DOUBLE,
)

METADATA = struct(
    UPCOMING,
    plot_keywords=TEXT,
    num_voted_users=INT,
    num_user_for_reviews=INT,
    num_critic_for_reviews=INT,
    gross=BIGINT,
    imdb_score=DOUBLE,
)

# Metadata columns used as model features.
CATEGORY_FEATURES = [
    "director_name",
    "actor_1_name",
    "language",
    "content_rating",
    "genres",
]
NUMBER_FEATURES = ["budget", "cast_total_facebook_likes"]
FEATURES = CATEGORY_FEATURES + NUMBER_FEATURES

UPCOMING_CELLS = struct(**dict.fromkeys(UPCOMING.names, TEXT))
METADATA_CELLS = struct(**dict.fromkeys(METADATA.names, TEXT))

CRAWL_RECORD = struct(
    movie_imdb_link=TEXT,
    movie_title=TEXT,
    title_year=TEXT,
    genres=TEXT_ARRAY,
    country=TEXT_ARRAY,
    language=TEXT_ARRAY,
    plot_keywords=TEXT_ARRAY,
    color=TEXT_ARRAY,
    budget=TEXT_ARRAY,
    gross=TEXT_ARRAY,
    imdb_score=TEXT_ARRAY,
    num_voted_users=INT,
    duration=TEXT_ARRAY,
    aspect_ratio=TEXT,
    content_rating=TEXT_ARRAY,
    num_user_for_reviews=INT,
    num_critic_for_reviews=INT,
    cast_info=ArrayType(
        struct(actor_name=TEXT, actor_link=TEXT, actor_facebook_likes=TEXT)
    ),
    director_info=struct(
        director_name=TEXT, director_link=TEXT, director_facebook_likes=TEXT
    ),
    num_facebook_like=TEXT,
)

INPUTS = {
    "movies": struct(movieid=BIGINT, title=TEXT, genres=TEXT),
    "links": struct(movieid=BIGINT, imdbid=TEXT),
    "ratings": struct(userid=BIGINT, movieid=BIGINT, rating=DOUBLE, rated_at=TIMESTAMP),
    "title_pages": struct(page_id=BIGINT, url=TEXT, fetched_at=TIMESTAMP, html=TEXT),
    "like_widgets": struct(widget_id=BIGINT, url=TEXT, fetched_at=TIMESTAMP, html=TEXT),
    "crawl_records": struct(struct(record_id=BIGINT), CRAWL_RECORD),
    "crawl_feed": struct(line_no=BIGINT, line=TEXT),
    "currency_rates": struct(line_no=BIGINT, code=TEXT, rate=DOUBLE),
    "movie_metadata": struct(struct(line_no=BIGINT), METADATA_CELLS),
    "manual_metadata": struct(struct(line_no=BIGINT), METADATA_CELLS),
    "upcoming_movies": struct(struct(line_no=BIGINT), UPCOMING_CELLS),
    "metadata_files": struct(file_id=BIGINT, exported_at=TIMESTAMP, content=TEXT),
}
