"""DuckDB reference queries over the input tables, used by the tests to verify the streaming jobs' final output."""

from reelyard.functions.sql import tags
from reelyard.ratings.sql import VOTES

DAILY_GENRE_RATINGS = f"""
SELECT genre, (rated_at AT TIME ZONE 'UTC')::date AS rating_date, count(*) AS rating_count, avg(rating) AS mean_rating
FROM (SELECT rating, rated_at, unnest({tags("genres")}) AS genre FROM {VOTES} JOIN movies USING (movieid))
WHERE rated_at IS NOT NULL GROUP BY ALL
"""
