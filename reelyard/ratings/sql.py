"""What the ratings reports return, stated in DuckDB SQL over the input tables. The tests compare the two."""

from reelyard.functions.sql import number, strip, tags

VOTES = "(SELECT * FROM ratings WHERE rating IS NOT NULL)"

RATED_MOVIES = f"""
SELECT movieid, title, round(mean_rating)::int AS rating, genres,
       {number(strip("links.imdbid"), "bigint")} AS imdbid, rating_count, mean_rating
FROM (SELECT movieid, count(*) AS rating_count, avg(rating) AS mean_rating FROM {VOTES} GROUP BY movieid)
JOIN movies USING (movieid) JOIN links USING (movieid)
"""

MOVIE_RATING_STATISTICS = f"""
SELECT movieid, count(*) AS rating_count, count(DISTINCT userid) AS raters, avg(v.rating) AS mean_rating,
       median(v.rating) AS median_rating, stddev_samp(v.rating) AS spread, round(avg(v.rating))::int AS rating
FROM {VOTES} v GROUP BY movieid
"""

LATEST_VOTE_RATINGS = f"""
WITH marked AS (
    SELECT movieid, rating AS vote,
           row_number() OVER (PARTITION BY userid, movieid ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1 AS kept
    FROM {VOTES}
)
SELECT movieid, count(*) FILTER (kept) AS voters, count(*) FILTER (NOT kept) AS dropped_rows,
       avg(vote) FILTER (kept) AS mean_rating, round(mean_rating)::int AS rating,
       round(avg(vote))::int AS all_rows_rating, rating <> all_rows_rating AS changed
FROM marked GROUP BY movieid
"""

GENRE_DECADE_RATINGS = rf"""
WITH dated AS (
    SELECT movieid, rating, genres,
           coalesce(nullif(regexp_extract({strip("title")}, '\(([0-9]{{3}})[0-9]\)$', 1), '') || '0', 'unknown') AS own
    FROM {VOTES} JOIN movies USING (movieid)
), by_genre AS (
    SELECT movieid, rating, own, unnest({tags("genres")}) AS genre FROM dated
    UNION ALL SELECT movieid, rating, own, '' FROM dated
)
SELECT genre, coalesce(own, '') AS decade, count(DISTINCT movieid) AS movie_count, count(*) AS rating_count,
       avg(rating) AS mean_rating
FROM by_genre GROUP BY GROUPING SETS ((genre, own), (genre))
"""

TOP_MOVIES_PER_GENRE = f"""
WITH entries AS (
    SELECT movieid, title, rating_count, mean_rating, unnest({tags("genres")}) AS genre
    FROM (SELECT movieid, count(*) AS rating_count, avg(rating) AS mean_rating FROM {VOTES} GROUP BY movieid)
    JOIN movies USING (movieid) WHERE rating_count >= 20
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, rating_count DESC, movieid)::int AS rank,
       movieid, title, rating_count, mean_rating
FROM entries QUALIFY rank <= 10
"""

RATING_CLASS_HISTORY = f"""
WITH months AS (
    SELECT movieid, date_trunc('month', rated_at AT TIME ZONE 'UTC')::date AS month_start,
           count(*) AS month_count, sum(rating) AS month_sum
    FROM {VOTES} WHERE rated_at IS NOT NULL GROUP BY ALL
), running AS (
    SELECT movieid, month_start, month_count, (sum(month_count) OVER so_far)::bigint AS total_count,
           sum(month_sum) OVER so_far / sum(month_count) OVER so_far AS total_mean
    FROM months WINDOW so_far AS (PARTITION BY movieid ORDER BY month_start)
)
SELECT *, round(total_mean)::int AS rating,
       coalesce(rating <> lag(rating) OVER (PARTITION BY movieid ORDER BY month_start), false) AS changed
FROM running
"""

SIMILAR_MOVIES = f"""
WITH audience AS (SELECT DISTINCT movieid, userid FROM {VOTES}),
sizes AS (SELECT movieid, count(*) AS users FROM audience GROUP BY movieid),
pairs AS (
    SELECT a.movieid, b.movieid AS similar_movieid, count(*) AS shared_users
    FROM audience a JOIN audience b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY ALL HAVING count(*) >= 3
), scored AS (
    SELECT pairs.*, shared_users / (a.users + b.users - shared_users) AS similarity
    FROM pairs JOIN sizes a ON a.movieid = pairs.movieid JOIN sizes b ON b.movieid = pairs.similar_movieid
)
SELECT movieid,
       row_number() OVER (PARTITION BY movieid ORDER BY -similarity, -shared_users, similar_movieid)::int AS rank,
       similar_movieid, shared_users, similarity
FROM scored QUALIFY rank <= 10
"""
