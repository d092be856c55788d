"""DuckDB reference queries over the input tables. Tests compare their results with the batch job outputs."""

from reelyard.crawl.sql import MONEY_IN_USD, RUNTIME_AND_RATIO, TOP_CAST
from reelyard.functions.sql import like_count, number, strip, title_url
from reelyard.metadata.sql import LABELLED
from reelyard.ratings.sql import RATED_MOVIES, VOTES
from reelyard.schemas import METADATA

STORED_RATED_MOVIES = (
    f"SELECT movieid, title, rating, genres, imdbid FROM ({RATED_MOVIES})"
)

CRAWL_URLS = f"SELECT {title_url('imdbid')} AS url FROM ({RATED_MOVIES}) WHERE imdbid IS NOT NULL"

RATING_CHANGES = f"""
WITH loads AS (
    SELECT movieid, rating AS vote, coalesce(rated_at < TIMESTAMPTZ '2016-01-01 00:00:00+00', false) AS early
    FROM {VOTES} SEMI JOIN movies USING (movieid) SEMI JOIN links USING (movieid)
)
SELECT movieid, round(avg(vote) FILTER (early))::int AS previous_rating, round(avg(vote))::int AS rating,
       count(*) AS rating_count, count(*) FILTER (NOT early) AS new_ratings,
       CASE WHEN previous_rating IS NULL THEN 'inserted' WHEN previous_rating = rating THEN 'unchanged'
            ELSE 'updated' END AS "action"
FROM loads GROUP BY movieid
"""

LABELLED_MOVIES = f"""
SELECT movieid, movie_title, imdbid, director_name, actor_1_name, country, content_rating, duration, budget,
       cast_total_facebook_likes, genres, "language", rating, complete
FROM ({LABELLED})
"""


def _join_tags_sql(tags: str) -> str:
    return f"list_aggregate([{strip('tag')} FOR tag IN list_sort({tags})], 'string_agg', '|')"


FLAT_RECORDS = f"""
WITH plain AS (
    SELECT record_id, movie_title, movie_imdb_link, num_voted_users, num_user_for_reviews, num_critic_for_reviews,
           director_info.director_name AS director_name, {_join_tags_sql("r.genres")} AS genres,
           {_join_tags_sql("r.plot_keywords")} AS plot_keywords, r.language[1] AS "language", r.country[1] AS country,
           r.color[1] AS color, {strip("r.content_rating[1]")} AS content_rating,
           {number(strip("r.title_year"), "int")} AS title_year,
           {number(strip("r.imdb_score[1]"), "double")} AS imdb_score,
           {like_count("num_facebook_like")} AS movie_facebook_likes,
           CASE WHEN director_info IS NOT NULL THEN {like_count("director_info.director_facebook_likes")} END
               AS director_facebook_likes
    FROM crawl_records r
), dollars AS (
    SELECT record_id, max(usd) FILTER (field = 'budget') AS budget, max(usd) FILTER (field = 'gross') AS gross
    FROM ({MONEY_IN_USD}) GROUP BY record_id
)
SELECT record_id, {", ".join(f'"{name}"' for name in METADATA.names)}
FROM plain JOIN ({RUNTIME_AND_RATIO}) USING (record_id) JOIN ({TOP_CAST}) USING (record_id)
LEFT JOIN dollars USING (record_id)
"""
