"""Impute missing budgets using ridge regression of log budget on the other metadata columns."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    struct,
    when,
)

from reelyard.functions.sampling import is_held_out
from reelyard.metadata.cleaning import COMMON_DEFAULTS, get_latest_line_per_title
from reelyard.models.features import FeatureLookup
from reelyard.operators.frames import (
    materialize,
    alias_columns,
    all_not_null,
    union_all,
)
from reelyard.schemas import UPCOMING

CATEGORIES = ["director_name", "actor_1_name", "genres"]
# Smoothing strength: each category is treated as having this many extra films at the global mean.
PRIOR_FILMS = 2
LIKE_COUNTS = [name for name in UPCOMING.names if name.endswith("_likes")]
# Clip the other numeric features to plausible ranges so that a data entry error can't distort the fit.
PLAUSIBLE_RANGES = {"title_year": (1890, 2100), "duration": (0, 300)}
RIDGE_PENALTY = 0.01


def estimate_budgets(released: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Return (source, movie_title, known_budget, holdout, estimate, budget) for each title in the two flat files.

    The model is trained on released, non-holdout films with a positive budget; if there are none, the result is
    empty. Estimates are clipped to the range of the training budgets.
    """
    films = materialize(
        union_all(
            _prepare_films(released, "metadata"), _prepare_films(upcoming, "upcoming")
        )
    )
    is_training = (
        (col("source") == "metadata") & ~col("holdout") & all_not_null("label")
    )
    global_mean, lower, upper = (
        films.filter(is_training)
        .agg(avg("label"), F.min("label"), F.max("label"))
        .first()
    )

    if global_mean is None:
        predicted = films.limit(0).withColumn("estimate", lit(0.0))
    else:
        encoded = _with_features(
            films.withColumn("excess", when(is_training, col("label") - global_mean))
        )
        model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
            encoded.filter(is_training)
        )
        predicted = model.transform(encoded).withColumn(
            "estimate", exp(_clip("prediction", lower, upper))
        )

    rounded = coalesce(F.round("estimate").try_cast("bigint"), lit(2**63 - 1))
    budget = coalesce("known_budget", rounded).alias("budget")
    return predicted.select(
        "source", "movie_title", "known_budget", "holdout", "estimate", budget
    )


def _prepare_films(raw_df: DataFrame, source: str) -> DataFrame:
    selected = raw_df.select(
        "line_no", "movie_title", "budget", *CATEGORIES, *LIKE_COUNTS, *PLAUSIBLE_RANGES
    )
    budget = when(col("budget") > 0, col("budget"))
    derived = alias_columns(
        source=lit(source),
        known_budget=budget,
        label=log(budget),
        holdout=is_held_out("movie_title"),
    )
    return get_latest_line_per_title(selected, COMMON_DEFAULTS).select("*", *derived)


def _with_features(films: DataFrame) -> DataFrame:
    """Add `features`, encoding each category as its smoothed leave-one-out mean `excess` to avoid target leakage."""
    values = films.filter(all_not_null("excess")).unpivot(
        "excess", CATEGORIES, "feature", "value"
    )
    total = struct(*alias_columns(excess=F.sum("excess"), films=count("*"))).alias(
        "total"
    )
    names = [f"{feature}_total" for feature in CATEGORIES]
    joined = FeatureLookup(
        values.groupBy("feature", "value").agg(total), CATEGORIES, "total"
    ).attach(films, names)

    own_excess = coalesce("excess", lit(0.0))
    own_count = all_not_null("excess").cast("int")
    means = [
        (col(name).excess - own_excess) / (col(name).films - own_count + PRIOR_FILMS)
        for name in names
    ]
    features = array(
        *(coalesce(mean, lit(0.0)) for mean in means), *_numeric_features()
    )
    return joined.withColumn("features", array_to_vector(features))


def _numeric_features() -> list[Column]:
    """Build the numeric features. Each like count also gets an indicator, since 0 usually means missing."""
    likes = [greatest(name, lit(0)) for name in LIKE_COUNTS]
    clipped = [_clip(name, *bounds) for name, bounds in PLAUSIBLE_RANGES.items()]
    return [*map(log1p, likes), *map(signum, likes), *clipped]


def _clip(column: str, lower: float, upper: float) -> Column:
    return least(greatest(column, lit(lower)), lit(upper))
