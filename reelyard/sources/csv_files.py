"""Readers for CSV with a header, quoted fields and doubled-quote escaping, and for headerless exchange rate files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit, regexp_replace
from pyspark.sql.types import StructType

from reelyard.sources.numbering import with_row_numbers

# An empty field is null and "" is an empty string. Spark needs a sentinel nullValue (a noncharacter) to distinguish them.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "nullValue": "\uffff",
}

# Preserve leading and trailing whitespace.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Set lineSep rather than auto-detecting it, so that line breaks inside fields round-trip unchanged.
READ_BACK_OPTIONS = {**READ_OPTIONS, "multiLine": True, "lineSep": "\n"}

_QUOTED_CELL = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'


def read_csv(
    spark: SparkSession,
    path: str,
    line_breaks: bool | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, as string columns by default. Mismatched headers across files raise an error.

    `line_breaks` enables multiline fields, which requires one task per file; otherwise files are splittable.
    If it is None, it is detected by first scanning all lines in parallel for an unclosed quote.
    """
    if line_breaks is None:
        unquoted = regexp_replace("value", _QUOTED_CELL, "")
        line_breaks = (
            spark.read.text(path).agg(count_if(unquoted.rlike('(?:^|,)"'))).first()[0]
            > 0
        )
    return spark.read.options(
        **READ_OPTIONS, multiLine=line_breaks, inferSchema=infer_types
    ).csv(path)


def conform_to_schema(
    df: DataFrame, schema: StructType, required_columns: Collection[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns, matching by name regardless of order and case.

    Extra columns are dropped. Missing optional columns and values that fail to cast become null.
    """
    source_names = {name.lstrip("\ufeff").lower(): name for name in df.columns}
    missing = [name for name in required_columns if name not in source_names]
    if missing:
        raise ValueError(f"Columns {missing} are missing from {df.columns}")
    columns = {
        name: df[source_names[name]] if name in source_names else lit(None)
        for name in schema.names
    }
    return df.select(
        *(
            columns[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def read_currency_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read lines such as 'GBP,1.25834' as (line_no, code, rate), dropping those without a code or a valid rate."""
    return with_row_numbers(
        spark.read.csv(path, "code string, rate double"), "line_no"
    ).dropna()
