"""What the metadata reports return, stated in DuckDB SQL over the input tables. The tests compare the two."""

from pyspark.sql.types import StructType

from reelyard.functions.sql import metadata_imdbid, number, strip
from reelyard.ratings.sql import RATED_MOVIES, VOTES
from reelyard.schemas import METADATA, TEXT, UPCOMING

_ZERO_FILLED = [
    "gross",
    "num_critic_for_reviews",
    "num_user_for_reviews",
    "director_facebook_likes",
]
_ZERO_FILLED += [f"actor_{n}_facebook_likes" for n in (1, 2, 3)]
FILL_DEFAULTS = {
    "duration": 98,
    "aspect_ratio": 2.35,
    "title_year": 2001,
    "content_rating": "Not Rated",
}
FILL_DEFAULTS |= dict.fromkeys(_ZERO_FILLED, 0)


def cleaned_lines_sql(table: str, schema: StructType, fills: dict) -> str:
    cells = []
    for field in schema:
        cell = strip(f"line.{field.name}")
        kind = field.dataType.simpleString()
        value = (
            f"nullif({cell}, '')"
            if field.dataType == TEXT
            else number(cell, kind, signed=True)
        )
        fill = fills.get(field.name, "" if field.dataType == TEXT else None)
        cells.append(
            (value if fill is None else f"coalesce({value}, {fill!r})")
            + f' AS "{field.name}"'
        )
    return f"SELECT * FROM (SELECT line_no, {', '.join(cells)} FROM {table} line) WHERE movie_title <> ''"


def _latest_line_per_title_sql(lines: str) -> str:
    return f"SELECT * EXCLUDE (line_no) FROM ({lines}) QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_title)"


CLEAN_METADATA = _latest_line_per_title_sql(
    cleaned_lines_sql("movie_metadata", METADATA, FILL_DEFAULTS)
)
CLEAN_UPCOMING = _latest_line_per_title_sql(
    cleaned_lines_sql("upcoming_movies", UPCOMING, FILL_DEFAULTS | {"budget": 4500000})
)

LABELLED = f"""
SELECT movieid, imdbid, rating, mean_rating, m.*,
       budget IS NOT NULL AND cast_total_facebook_likes IS NOT NULL AS complete
FROM ({RATED_MOVIES}) JOIN ({CLEAN_METADATA}) m ON imdbid = {metadata_imdbid("movie_imdb_link")}
"""

CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, line_no, unnest({schema.names}) AS column_name,
               unnest({[field.dataType.simpleString() for field in schema]}) AS declared,
               unnest([{", ".join(f"line.{name}" for name in schema.names)}]) AS raw_value FROM {table} line"""
    for table, schema in (("movie_metadata", METADATA), ("upcoming_movies", UPCOMING))
)

_CLASSIFIED_CELLS = rf"""
SELECT *, coalesce({strip("raw_value")}, '') AS cell,
       CASE WHEN cell = '' THEN 'empty' WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN 'integer'
            WHEN regexp_full_match(cell, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN 'decimal' ELSE 'other' END AS kind
FROM ({CELLS})
"""

COLUMN_PROFILES = f"""
SELECT source, column_name, count(*) FILTER (kind = 'empty') AS empty_cells,
       count(*) FILTER (kind = 'integer') AS integer_cells, count(*) FILTER (kind = 'decimal') AS decimal_cells,
       count(*) FILTER (kind = 'other') AS other_cells, count(DISTINCT nullif(cell, '')) AS distinct_values,
       max(length(cell))::int AS max_length,
       CASE WHEN other_cells > 0 OR distinct_values = 0 THEN 'string' WHEN decimal_cells > 0 THEN 'double'
            WHEN count(try_cast(cell AS int)) = integer_cells THEN 'int'
            WHEN count(try_cast(cell AS bigint)) = integer_cells THEN 'bigint' ELSE 'double' END AS inferred_type
FROM ({_CLASSIFIED_CELLS}) GROUP BY source, column_name
"""

METADATA_VIOLATIONS = f"""
SELECT source, line_no, column_name,
       CASE WHEN column_name = 'movie_title' AND cell = '' THEN 'missing_key'
            WHEN column_name = 'movie_imdb_link' AND {metadata_imdbid("cell")} IS NULL THEN 'no_title_id'
            WHEN declared = 'string' OR kind = 'empty' THEN NULL
            WHEN kind = 'other' OR (kind = 'decimal' AND declared <> 'double') THEN 'not_a_number'
            WHEN declared = 'int' AND try_cast(cell AS int) IS NULL THEN 'out_of_range'
            WHEN declared = 'bigint' AND try_cast(cell AS bigint) IS NULL THEN 'out_of_range' END AS problem,
       raw_value
FROM ({_CLASSIFIED_CELLS}) WHERE problem IS NOT NULL
"""

FILL_DEFAULT_ESTIMATES = " UNION ALL ".join(
    f"""(WITH cells AS (SELECT {number(strip(name), kind, signed=True)}::double AS known FROM movie_metadata)
    SELECT '{name}' AS column_name, {default}::double AS current_default, count(known) AS known_rows,
           count(*) - count(known) AS missing_rows, median(known) AS median_value,
           (SELECT known FROM cells WHERE known IS NOT NULL GROUP BY known ORDER BY count(*) DESC, known LIMIT 1)
               AS commonest_value
    FROM cells)"""
    for name, kind, default in [
        ("duration", "int", 98),
        ("aspect_ratio", "double", 2.35),
        ("title_year", "int", 2001),
        ("budget", "bigint", 4500000),
    ]
)

CATALOG_COVERAGE = f"""
WITH checked AS (
    SELECT movieid, votes,
           CASE WHEN votes IS NULL THEN 'unrated' WHEN rating IS NULL THEN 'unlinked' WHEN imdbid IS NULL THEN 'bad_id'
                WHEN complete IS NULL THEN 'no_metadata' WHEN complete THEN 'trainable' ELSE 'incomplete' END AS outcome
    FROM movies
    LEFT JOIN (SELECT movieid, count(*) AS votes FROM {VOTES} GROUP BY movieid) USING (movieid)
    LEFT JOIN ({RATED_MOVIES}) USING (movieid)
    LEFT JOIN (SELECT movieid, bool_or(complete) AS complete FROM ({LABELLED}) GROUP BY movieid) USING (movieid)
)
SELECT outcome, count(movieid) AS movie_count, coalesce(sum(votes), 0)::bigint AS rating_count,
       count(movieid) / nullif((SELECT count(*) FROM movies), 0) AS "share"
FROM (SELECT unnest(['unrated', 'unlinked', 'bad_id', 'no_metadata', 'incomplete', 'trainable']) AS outcome)
LEFT JOIN checked USING (outcome) GROUP BY outcome
"""

TITLE_COLLISIONS = f"""
WITH lines AS (
    SELECT line_no, {strip("movie_title")} AS title, {metadata_imdbid(strip("movie_imdb_link"))} AS id,
           first(id) OVER (PARTITION BY title ORDER BY line_no DESC) AS kept_imdbid
    FROM movie_metadata WHERE title <> ''
)
SELECT title AS movie_title, count(*) AS row_count, count(DISTINCT id) AS films, max(line_no) AS kept_line_no,
       kept_imdbid,
       count(DISTINCT id) FILTER (id IS DISTINCT FROM kept_imdbid) AS lost_films
FROM lines GROUP BY title, kept_imdbid HAVING films > 1
"""

REPEATED_LABELS = f"""
SELECT imdbid, count(*) AS row_count, count(DISTINCT movieid) AS movies, count(DISTINCT movie_title) AS titles,
       min(rating) AS lowest_rating, max(rating) AS highest_rating, count(DISTINCT rating) > 1 AS conflicting
FROM ({LABELLED}) GROUP BY imdbid HAVING count(*) > 1
"""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

PROPOSED_LINKS = rf"""
WITH unlinked AS (
    SELECT movieid, {strip("title")} AS whole, try_cast(whole[-5:-2] AS bigint) AS released,
           regexp_replace(whole[:-8], '(?s)^(.*), (The|A)$', '\2 \1') AS name
    FROM movies LEFT JOIN links USING (movieid)
    WHERE {number(strip("imdbid"), "bigint")} IS NULL AND regexp_matches(whole, ' \([0-9]{{4}}\)$')
), offered AS (
    SELECT movieid, {metadata_imdbid("movie_imdb_link")} AS imdbid, movie_title, abs(title_year - released) AS gap
    FROM unlinked JOIN ({CLEAN_METADATA}) ON translate(name, {_LOWER}) = translate(movie_title, {_LOWER})
    WHERE imdbid IS NOT NULL AND gap <= 1
)
SELECT movieid, imdbid, movie_title, gap::int AS year_gap, count(*) OVER (PARTITION BY movieid) AS candidates
FROM offered QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY gap, imdbid, movie_title) = 1
"""

BUDGET_RETURNS = f"""
SELECT title_year, count(*) AS films, count(*) FILTER (gross > budget) AS profitable, avg(budget) AS mean_budget,
       avg(gross) AS mean_gross, median(gross / budget) AS median_return,
       first(movie_title ORDER BY gross / budget DESC, movie_title) AS best_title
FROM ({CLEAN_METADATA}) WHERE budget > 0 AND gross > 0 GROUP BY title_year
"""

SCORE_AGREEMENT = f"""
SELECT try_cast(floor(title_year / 10) * 10 AS int) AS decade, count(*) AS row_count,
       avg(imdb_score) AS mean_site_score,
       avg(2 * mean_rating) AS mean_audience_score, avg(abs(imdb_score - 2 * mean_rating)) AS mean_gap,
       CASE WHEN count(DISTINCT imdb_score) > 1 AND count(DISTINCT mean_rating) > 1
            THEN corr(imdb_score, mean_rating) END AS correlation
FROM ({LABELLED}) WHERE imdb_score IS NOT NULL GROUP BY 1
"""

KEYWORD_RATINGS = f"""
WITH labelled AS ({LABELLED}), keywords AS (
    SELECT rating, unnest(list_distinct([{strip("piece")} FOR piece IN string_split(plot_keywords, '|')])) AS keyword
    FROM labelled
)
SELECT keyword, count(*) AS row_count, avg(rating) AS mean_rating,
       count(*) FILTER (rating >= 4) / count(*) AS high_share,
       avg(rating) / nullif((SELECT avg(rating) FROM labelled), 0) AS lift
FROM keywords WHERE keyword <> '' GROUP BY keyword HAVING count(*) >= 5
"""

_HISTORIES = ", ".join(
    f"""(SELECT {measure} FROM labelled past
         WHERE past.{column} = nullif(u.{column}, '') AND past.title_year < u.title_year) AS {role}_{name}"""
    for role, column in (("director", "director_name"), ("actor", "actor_1_name"))
    for name, measure in (("movies", "count(*)"), ("rating", "avg(rating)"))
)

UPCOMING_TRACK_RECORDS = f"WITH labelled AS ({LABELLED}) SELECT movie_title, {_HISTORIES} FROM ({CLEAN_UPCOMING}) u"
