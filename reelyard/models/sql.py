"""What the feature and Bayes queries return, stated in DuckDB SQL over the input tables. The tests compare the two."""

from reelyard.functions.sql import hash_bucket
from reelyard.metadata.sql import CLEAN_UPCOMING, LABELLED
from reelyard.models.features import CODES
from reelyard.schemas import CATEGORY_FEATURES


def _unpivot_sql(columns: list[str]) -> str:
    return f"""unnest({columns}) AS feature, unnest([{", ".join(f'"{name}"' for name in columns)}]) AS "value" """


def _encode_sql(rows: str) -> str:
    codes = [
        f"""coalesce((SELECT code FROM vocabulary WHERE feature = '{feature}' AND "value" = r.{feature}),
                     (SELECT count(*) FROM vocabulary WHERE feature = '{feature}'))::int AS {code}"""
        for feature, code in zip(CATEGORY_FEATURES, CODES)
    ]
    return f"SELECT r.*, {', '.join(codes)} FROM {rows} r"


_COMMON_CTES = f"""
WITH split AS (SELECT *, {hash_bucket("imdbid")} AS bucket, bucket = 9 AS holdout FROM ({LABELLED})),
scorable AS (SELECT * FROM ({CLEAN_UPCOMING}) WHERE cast_total_facebook_likes IS NOT NULL),
vocabulary AS (
    SELECT feature, "value", (rank() OVER (PARTITION BY feature ORDER BY "value") - 1)::int AS code,
           count(*) AS row_count
    FROM (SELECT {_unpivot_sql(CATEGORY_FEATURES)} FROM split WHERE complete) GROUP BY feature, "value"
),
encoded AS ({_encode_sql("split")}),
codes AS (SELECT movieid, movie_title, holdout, rating, {_unpivot_sql(CODES)} FROM encoded),
classes AS (
    SELECT rating AS class, count(*) AS class_rows,
           ln((count(*) + 1) / (sum(count(*)) OVER () + count(*) OVER ())) AS log_prior
    FROM encoded WHERE NOT holdout GROUP BY rating
),
weights AS (
    SELECT rating AS class, feature, sum("value")::bigint AS code_sum,
           ln((sum("value") + 1) / (sum(sum("value")) OVER (PARTITION BY rating) + 5)) AS log_weight
    FROM codes WHERE NOT holdout GROUP BY rating, feature
)
"""
_CODES = ", ".join(CODES)

HOLDOUT_SPLIT = f"{_COMMON_CTES} SELECT movieid, movie_title, imdbid, rating, bucket, holdout FROM split"

CATEGORY_VOCABULARY = f"{_COMMON_CTES} SELECT * FROM vocabulary"

TREE_FEATURES = f"""{_COMMON_CTES}
SELECT movieid, movie_title, rating, {_CODES}, budget, cast_total_facebook_likes, holdout FROM encoded WHERE complete
"""

BAYES_FEATURES = f"{_COMMON_CTES} SELECT movieid, movie_title, rating, {_CODES}, holdout FROM encoded"

SCORING_FEATURES = f"""{_COMMON_CTES}
SELECT movie_title, {_CODES}, budget, cast_total_facebook_likes FROM ({_encode_sql("scorable")})
"""

NAIVE_BAYES_PARAMETERS = f"""{_COMMON_CTES}
SELECT class AS rating, feature, class_rows, code_sum, log_prior, log_weight FROM classes JOIN weights USING (class)
"""

NAIVE_BAYES_PREDICTIONS = f"""{_COMMON_CTES}
SELECT movieid, movie_title, holdout, rating, first(class ORDER BY score DESC, class) AS prediction
FROM (
    SELECT movieid, movie_title, holdout, rating, class,
           max(log_prior) + sum("value" * log_weight ORDER BY feature) AS score
    FROM codes JOIN weights USING (feature) JOIN classes USING (class) GROUP BY ALL
) GROUP BY ALL
"""

CATEGORICAL_BAYES_PREDICTIONS = f"""{_COMMON_CTES},
seen AS (SELECT rating AS class, feature, "value", count(*) AS times FROM codes WHERE NOT holdout GROUP BY ALL),
sizes AS (
    SELECT {CODES}[list_position({CATEGORY_FEATURES}, feature)] AS feature, count(*) AS size FROM vocabulary GROUP BY 1
),
scores AS (
    SELECT movieid, movie_title, holdout, rating, class,
           max(log_prior) + sum(ln((coalesce(times, 0) + 1) / (class_rows + coalesce(size, 0) + 1))) AS score
    FROM codes JOIN weights USING (feature) JOIN classes USING (class)
    LEFT JOIN sizes USING (feature) LEFT JOIN seen USING (class, feature, "value") GROUP BY ALL
)
SELECT movieid, movie_title, holdout, rating, min(class) FILTER (behind <= 1e-9) AS prediction,
       exp(-arg_min(behind, class) FILTER (behind <= 1e-9)) / sum(exp(-behind)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY movieid, movie_title) - score AS behind FROM scores) GROUP BY ALL
"""

_COLUMNS = [*CATEGORY_FEATURES, "country"]

FEATURE_RELEVANCE = f"""{_COMMON_CTES},
cells AS (
    SELECT feature, "value", rating, count(*) AS observed, sum(count(*)) OVER (PARTITION BY feature) AS total,
           sum(count(*)) OVER (PARTITION BY feature, "value")
               * sum(count(*)) OVER (PARTITION BY feature, rating) AS margins
    FROM (SELECT rating, {_unpivot_sql(_COLUMNS)} FROM split WHERE complete) GROUP BY feature, "value", rating
)
SELECT feature, count(DISTINCT "value") AS categories, count(DISTINCT rating)::int AS classes,
       CASE WHEN least(categories, classes) > 1
            THEN greatest(sum(total * observed * observed / margins) - max(total), 0) END AS chi_square,
       sqrt(chi_square / max(total) / (least(categories, classes) - 1)) AS cramers_v
FROM (SELECT unnest({_COLUMNS}) AS feature) LEFT JOIN cells USING (feature) GROUP BY feature
"""

UPCOMING_CATEGORY_DRIFT = f"""{_COMMON_CTES},
coming AS (
    SELECT feature, "value", count(*) AS arrivals FROM (SELECT {_unpivot_sql(CATEGORY_FEATURES)} FROM scorable) GROUP BY ALL
),
sides AS (SELECT * FROM vocabulary FULL JOIN coming USING (feature, "value"))
SELECT feature, (SELECT count(*) FROM scorable) AS upcoming_rows,
       coalesce(sum(arrivals) FILTER (code IS NULL), 0)::bigint AS unseen_rows,
       count(arrivals) FILTER (code IS NULL) AS unseen_values,
       sum(abs(coalesce(row_count, 0) / nullif((SELECT count(*) FROM split WHERE complete), 0)
               - coalesce(arrivals, 0) / nullif((SELECT count(*) FROM scorable), 0))) / 2 AS distance
FROM (SELECT unnest({CATEGORY_FEATURES}) AS feature) LEFT JOIN sides USING (feature) GROUP BY feature
"""
