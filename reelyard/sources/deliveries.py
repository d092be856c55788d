"""Parse deliveries: many small CSV files, each with its own header.

Spark's CSV source applies one header to all files and can't report which record of which file was malformed.
Each file is therefore read as a single row and split into records and fields by regular expressions in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from reelyard.functions.lists import literal_array, first
from reelyard.functions.text import matches
from reelyard.operators.frames import alias_columns

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_TRUNCATED_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN},)*+{_QUOTED_PREFIX_PATTERN}"
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def with_file_metadata(wholetext_df: DataFrame) -> DataFrame:
    """Project a batch or streaming `wholetext` scan to (file_id, exported_at, content, file_path).

    `file_id` is a hash of the path, and `exported_at` is the file's modification time.
    """
    return wholetext_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time").alias("exported_at"),
        col("value").alias("content"),
        "_metadata.file_path",
    )


def split_deliveries(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each file's `content` into one row per CSV record, preserving the file's other columns.

    `record_no` is 1-based and `record` is the raw text. A record is `well_formed` if its quotes are closed and its
    field count matches the header. `columns` are matched to the header case-insensitively and populated only for
    well-formed records. Empty and missing fields are null.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    lines = array_remove(regexp_extract_all("content", lit(_RECORD_PATTERN)), "")
    header = transform(_split_fields(first("lines")), lower).alias("header")
    with_header = files.select(*passthrough_columns, lines.alias("lines")).select(
        "*", header
    )
    column_indices = transform(
        literal_array(columns, "string"),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    with_indices = with_header.select(
        *passthrough_columns,
        "lines",
        *alias_columns(places=column_indices, width=size("header")),
    )
    # A non-outer explode would make Spark infer a filter for empty files, which parses every file a second time.
    exploded = with_indices.select(
        *passthrough_columns,
        "places",
        "width",
        posexplode_outer("lines").alias("record_no", "record"),
    )

    # Splitting records is cheap. Repartition before parsing fields, since one file may hold most of the records.
    records = exploded.filter(col("record_no") > 0).repartition("file_id", "record_no")
    record = col("record")
    well_formed = (size("cells") == col("width")) & ~(
        record.contains('"') & matches(record, _TRUNCATED_RECORD_PATTERN)
    )
    validated = records.withColumn("cells", _split_fields(record)).withColumn(
        "well_formed", well_formed
    )
    parsed = validated.withColumn("cells", when(col("well_formed"), col("cells")))
    values = [get("cells", get("places", index)) for index in range(len(columns))]
    output_columns = [
        when(value != "", value).alias(name) for name, value in zip(columns, values)
    ]
    return parsed.select(
        *passthrough_columns, "record_no", "record", "well_formed", *output_columns
    )


def _split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf"\G,({_FIELD_PATTERN})")
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    pattern = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, pattern, 2))
    ).otherwise(cell)
