"""DuckDB reference queries over the input tables. The tests compare the people reports against their results."""

from reelyard.functions.sql import first_id, strip
from reelyard.ratings.sql import RATED_MOVIES

_CREDITS = f"""
films AS (
    SELECT {first_id("movie_imdb_link", "tt")} AS film_id,
           {first_id("director_info.director_link", "nm")} AS director_id,
           cast_info
    FROM crawl_records WHERE film_id IS NOT NULL QUALIFY record_id = max(record_id) OVER (PARTITION BY film_id)
), credits AS (
    SELECT film_id, try_cast(film_id[3:] AS bigint) AS imdbid, director_id,
           {first_id("actor.actor_link", "nm")} AS person_id, nullif({strip("actor.actor_name")}, '') AS name
    FROM (SELECT *, unnest(cast_info) AS actor FROM films) WHERE person_id IS NOT NULL
), rated AS ({RATED_MOVIES})
"""

ACTOR_RATINGS = f"""
WITH {_CREDITS}, stars AS (SELECT DISTINCT person_id, movieid, rating FROM credits JOIN rated USING (imdbid))
SELECT person_id, actor_name, films, count(rating) AS rated_movies, avg(rating) AS mean_rating,
       max(rating) AS best_rating
FROM (SELECT person_id, min(name) AS actor_name, count(DISTINCT film_id) AS films FROM credits GROUP BY person_id)
LEFT JOIN stars USING (person_id) GROUP BY ALL
"""

DIRECTOR_ACTOR_PAIRS = f"""
WITH {_CREDITS},
stars AS (SELECT DISTINCT director_id, person_id, movieid, rating FROM credits JOIN rated USING (imdbid)),
pairs AS (
    SELECT director_id, person_id, count(DISTINCT film_id) AS together
    FROM credits WHERE director_id <> person_id GROUP BY ALL HAVING together >= 2
)
SELECT director_id, person_id AS actor_id, together AS films, together / directed AS director_share,
       avg(rating) AS mean_rating
FROM pairs JOIN (SELECT director_id, count(*) AS directed FROM films GROUP BY director_id) USING (director_id)
LEFT JOIN stars USING (director_id, person_id) GROUP BY ALL
"""
