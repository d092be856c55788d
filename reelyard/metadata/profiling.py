"""Profile flat metadata before loading: types, schema violations, defaults, distributions and non-ASCII text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    every,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    length,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    some,
    struct,
    when,
)
from pyspark.sql.types import DataType

from reelyard.functions.ascii import drop_non_ascii, fold_to_ascii, has_non_ascii
from reelyard.functions.links import metadata_imdbid
from reelyard.functions.sketches import distinct_sketch, merge_group
from reelyard.functions.text import (
    DECIMAL,
    DIGITS,
    SIGN,
    matches,
    null_to_blank,
    strip,
    to_integer,
)
from reelyard.metadata.cleaning import UPCOMING_DEFAULTS, convert
from reelyard.operators.frames import (
    literal_table,
    materialize,
    alias_columns,
    all_not_null,
    union_all,
    add_missing_keys,
)
from reelyard.operators.ordered import exact_median
from reelyard.schemas import BIGINT, DOUBLE, INT, METADATA

ESTIMATED_DEFAULTS = ["duration", "aspect_ratio", "title_year", "budget"]

# A quantile sketch of this size has a rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8192


def _cell_columns(raw_df: DataFrame) -> list[str]:
    return [name for name in raw_df.columns if name != "line_no"]


def _unpivot_cells(raw_df: DataFrame) -> DataFrame:
    return raw_df.unpivot("line_no", _cell_columns(raw_df), "column_name", "raw_value")


def _unpivot_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    cells = union_all(
        *(
            _unpivot_cells(raw_df).withColumn("source", lit(name))
            for name, raw_df in sources.items()
        )
    )
    return cells.withColumn("value", null_to_blank(strip("raw_value")))


def profile_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report cell counts by kind, distinct count, maximum length and narrowest fitting type per source and column."""
    cells = _unpivot_sources(sources).select(
        "source", "column_name", "value", lit(1).alias("cells")
    )
    placeholder_rows = [
        (name, column, "", 0)
        for name, raw_df in sources.items()
        for column in _cell_columns(raw_df)
    ]
    with_placeholders = cells.union(
        literal_table(cells.sparkSession, placeholder_rows, cells.schema)
    )
    value_counts = with_placeholders.groupBy("source", "column_name", "value").agg(
        F.sum("cells").alias("cells")
    )

    is_empty = col("value") == ""
    kind = (
        when(is_empty, "empty")
        .when(matches("value", SIGN + DIGITS), "integer")
        .when(matches("value", SIGN + DECIMAL), "decimal")
        .otherwise("other")
    )

    def count_cells_of_kind(name: str) -> Column:
        return F.sum(when(col("kind") == name, col("cells")).otherwise(0)).alias(
            f"{name}_cells"
        )

    def all_castable_to(integer_type: str) -> Column:
        return every(
            is_empty | to_integer("value", integer_type, signed=True).isNotNull()
        )

    inferred_type = (
        when(some(col("kind") == "other") | every(is_empty), "string")
        .when(all_castable_to("int"), "int")
        .when(all_castable_to("bigint"), "bigint")
        .otherwise("double")
    )
    return (
        value_counts.withColumn("kind", kind)
        .groupBy("source", "column_name")
        .agg(
            *map(count_cells_of_kind, ["empty", "integer", "decimal", "other"]),
            count_if(~is_empty).alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            inferred_type.alias("inferred_type"),
        )
    )


def find_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return every cell that violates the schema or yields no join key, with its `problem` and raw value."""
    column = col("column_name")
    value = col("value")

    def has_type(*data_types: DataType) -> Column:
        return column.isin(
            [field.name for field in METADATA if field.dataType in data_types]
        )

    problem = (
        when(column == "movie_title", when(value == "", "missing_key"))
        .when(
            column == "movie_imdb_link",
            when(metadata_imdbid(value).isNull(), "no_title_id"),
        )
        .when(value == "", None)
        .when(has_type(DOUBLE) & ~matches(value, SIGN + DECIMAL), "not_a_number")
        .when(has_type(INT, BIGINT) & ~matches(value, SIGN + DIGITS), "not_a_number")
        .when(has_type(INT) & value.try_cast(INT).isNull(), "out_of_range")
        .when(has_type(BIGINT) & value.try_cast(BIGINT).isNull(), "out_of_range")
    )
    checked = _unpivot_sources(sources).select(
        "source", "line_no", "column_name", problem.alias("problem"), "raw_value"
    )
    return checked.filter(all_not_null("problem"))


def estimate_defaults(
    raw_df: DataFrame, columns: Sequence[str] = ESTIMATED_DEFAULTS
) -> DataFrame:
    """Report the loaders' default for each column alongside the exact median and mode of its non-null values."""
    values = convert(raw_df.select(*columns)).unpivot(
        [], list(columns), "column_name", "value"
    )
    value_counts = materialize(values.groupBy("column_name", "value").count())
    has_value = col("value").isNotNull()
    summary = value_counts.groupBy("column_name").agg(
        F.sum(when(has_value, col("count"))).alias("known_rows"),
        F.sum(when(~has_value, col("count"))).alias("missing_rows"),
        min_by("value", when(has_value, struct(-col("count"), "value"))).alias(
            "commonest_value"
        ),
    )
    estimates = summary.join(
        exact_median(value_counts.filter(has_value), ["column_name"]),
        "column_name",
        "left",
    )
    defaults = map_from_arrays(
        lit(list(columns)), lit([float(UPCOMING_DEFAULTS[name]) for name in columns])
    )
    return add_missing_keys(
        estimates, "column_name", columns, zeros=["known_rows", "missing_rows"]
    ).select(
        "column_name",
        defaults[col("column_name")].alias("current_default"),
        "known_rows",
        "missing_rows",
        col("median").alias("median_value"),
        "commonest_value",
    )


def estimate_distinct_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-empty cells and estimate the distinct count of each text column, without shuffling the values."""
    cells = raw_df.unpivot([], list(columns), "feature", "value").withColumn(
        "value", strip("value")
    )
    sketches = (
        cells.filter(col("value") != "")
        .select("*", merge_group())
        .groupBy("feature", "merge_group")
        .agg(*alias_columns(rows=count("*"), sketch=distinct_sketch("value")))
    )
    aggregations = alias_columns(
        filled_rows=F.sum("rows"),
        distinct_values=hll_sketch_estimate(hll_union_agg("sketch")),
    )
    report = sketches.groupBy("feature").agg(*aggregations)
    return add_missing_keys(
        report, "feature", columns, zeros=["filled_rows", "distinct_values"]
    )


def estimate_percentiles(metadata: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each integer column. Every `value` occurs in the column (no interpolation)."""
    values = metadata.unpivot(
        [], [col(name).cast(BIGINT).alias(name) for name in columns], "feature", "value"
    )
    sketches = (
        values.dropna()
        .groupBy("feature")
        .agg(
            *alias_columns(
                known_rows=count("*"),
                sketch=kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE),
            )
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percent / 100 for percent in range(1, 100)])
    )
    return sketches.select(
        "feature", "known_rows", posexplode(quantiles).alias("index", "value")
    ).select("feature", (col("index") + 1).alias("percentile"), "known_rows", "value")


def find_non_ascii_cells(raw_df: DataFrame) -> DataFrame:
    """Return cells containing non-ASCII characters, with those transliterated (`folded`) and removed (`dropped`)."""
    cell = col("raw_value")
    non_ascii_cells = _unpivot_cells(raw_df).filter(has_non_ascii(cell))
    return non_ascii_cells.select(
        "line_no",
        "column_name",
        *alias_columns(folded=fold_to_ascii(cell), dropped=drop_non_ascii(cell)),
    )


def transliterate_cells(raw_df: DataFrame) -> DataFrame:
    """Transliterate every cell of the table to ASCII."""
    return raw_df.withColumns(
        {name: fold_to_ascii(col(name)) for name in _cell_columns(raw_df)}
    )


def compare_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Diff two tables, returning each key's new row, its `action` and, for updates, the sorted `changed_columns`."""
    columns = sorted(new_df.drop(key).columns)
    sides = [
        df.select(key, struct(*columns).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    ]
    before, after = col("old"), col("new")
    differing_columns = concat_ws(
        ",", *(when(~before[name].eqNullSafe(after[name]), name) for name in columns)
    )
    changed_columns = when(
        before.isNotNull() & after.isNotNull(), differing_columns
    ).otherwise("")
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(changed_columns != "", "updated")
        .otherwise("unchanged")
    )
    return (
        sides[0]
        .join(sides[1], key, "full")
        .select(
            key, "new.*", *alias_columns(action=action, changed_columns=changed_columns)
        )
    )
