"""Parse JSON records from files of any layout and from crawler feeds that were interrupted and resumed."""

import json
import sys
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    is_variant_null,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StructField,
    StructType,
    VariantType,
)

from reelyard.functions.lists import first, last
from reelyard.operators.frames import alias_columns, union_all
from reelyard.schemas import CRAWL_RECORD, INT, TEXT, struct

ASCII_SPACE = " \t\n\x0b\x0c\r"
ARRAY_PUNCTUATION = "[]," + ASCII_SPACE
BYTE_ORDER_MARK = "\ufeff"
END_MARKER = "_end_of_line"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read any mix of JSON Lines and JSON arrays as (place, record, unreadable) rows. `place` sorts in file order.

    The layout is not inferred. Lines holding complete records are parsed in parallel without a shuffle. A file's
    remaining lines (pretty-printed or malformed) are streamed in order through one task that recovers their records.
    Text that belongs to no record is returned in `unreadable`. Fields with a type mismatch are null.
    """
    line_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    trimmed = btrim("value", lit(ARRAY_PUNCTUATION + BYTE_ORDER_MARK))
    # Spark's parser stops after the first value, so it only reaches the end marker if it consumed the whole line.
    values = from_json(
        _with_end_marker(trimmed),
        ArrayType(struct(schema, **{END_MARKER: BooleanType()})),
    )
    lines = spark.read.text(path).select(
        "value", *alias_columns(line=line_position, values=values)
    )

    all_null_record = F.struct(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
    records = transform(
        F.slice("values", 1, size("values") - 1),
        lambda value: value.dropFields(END_MARKER),
    )
    all_non_empty = forall(records, lambda record: record != all_null_record)
    is_complete = coalesce(when(last("values")[END_MARKER], all_non_empty), lit(False))
    parsed = lines.filter(is_complete).select(
        "line", posexplode(records).alias("index", "record")
    )

    unparsed_lines = (
        lines.filter(~is_complete)
        .select("line", "value")
        .repartition("line.file_path")
        .sortWithinPartitions("line")
    )
    segment_schema = struct(
        line=lines.schema["line"].dataType, index=INT, json=TEXT, unreadable=TEXT
    )
    recovered = unparsed_lines.mapInArrow(
        partial(_recover_records, frozenset(schema.names)), segment_schema
    )
    combined = union_all(
        parsed, recovered.withColumn("record", from_json("json", schema))
    )
    return combined.select(
        F.struct("line.*", "index").alias("place"), "record", "unreadable"
    )


def _recover_records(
    fields: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recover JSON records from unparsed lines, buffering any record that spans a batch boundary."""
    buffered_rows = []
    for batch, next_batch in pairwise(chain(batches, [None])):
        segments = []
        lines = buffered_rows + batch.to_pylist()
        for _, file_rows in groupby(lines, key=lambda row: row["line"]["file_path"]):
            rows = list(file_rows)
            buffered_rows = []
            line_offsets = list(
                accumulate((len(row["value"]) + 1 for row in rows), initial=0)
            )
            text = "".join(row["value"] + "\n" for row in rows)
            for start, end, kind in _split_json_segments(
                text, fields, may_go_on=next_batch is not None and rows[-1] is lines[-1]
            ):
                row_index = bisect_right(line_offsets, start) - 1
                char_offset = start - line_offsets[row_index]
                if kind == "open":
                    buffered_rows = [
                        rows[row_index]
                        | {
                            "value": " " * char_offset
                            + rows[row_index]["value"][char_offset:]
                        },
                        *rows[row_index + 1 :],
                    ]
                elif content := text[start:end].strip(
                    ARRAY_PUNCTUATION + BYTE_ORDER_MARK
                ):
                    segments.append(
                        {
                            "line": rows[row_index]["line"],
                            "index": char_offset,
                            kind: content,
                        }
                    )
        arrow_types = {
            "line": batch["line"].type,
            "index": pa.int32(),
            "json": pa.string(),
            "unreadable": pa.string(),
        }
        yield pa.RecordBatch.from_pylist(segments, pa.schema(arrow_types))


def _split_json_segments(
    text: str, fields: frozenset[str], may_go_on: bool
) -> Iterator[tuple[int, int, str]]:
    """Split `text` into (start, end, kind) segments.

    The kind is 'json' for an object with a known field and 'unreadable' for the text around such objects. If more
    input may follow (`may_go_on`), an incomplete trailing object is yielded as 'open'.
    """
    decoder = json.JSONDecoder(parse_int=str)
    last_end = 0
    start = text.find("{")
    while start >= 0:
        try:
            value, end = decoder.raw_decode(text, start)
        except (json.JSONDecodeError, RecursionError) as error:
            if may_go_on and getattr(error, "pos", 0) >= len(text):
                yield from [(last_end, start, "unreadable"), (start, len(text), "open")]
                return
            value, end = {}, start + 1
        if fields.isdisjoint(value):
            end = start + 1
        else:
            yield from [(last_end, start, "unreadable"), (start, end, "json")]
            last_end = end
        start = text.find("{", end)
    yield last_end, len(text), "unreadable"


def _with_end_marker(json_text: Column) -> Column:
    return concat(lit("["), json_text, lit(f',{{"{END_MARKER}":true}}]'))


def classify_feed(feed: DataFrame) -> DataFrame:
    """Parse and validate each feed line independently, so that a corrupt line does not affect the others.

    Lines containing only array punctuation are skipped. The rest get a `status`: 'broken' if not exactly one
    complete JSON object, 'mistyped' if an array, struct or int field has a type mismatch, and otherwise 'ok'.
    `record` holds the typed record for 'ok' lines.
    """
    text = regexp_replace(btrim("line", lit(ASCII_SPACE)), r",\z", "")
    variant_schema = struct(
        **dict.fromkeys(CRAWL_RECORD.names, VariantType()),
        **{END_MARKER: BooleanType()},
    )
    parsed = feed.filter(btrim("line", lit(ARRAY_PUNCTUATION)) != "").withColumn(
        "values",
        from_json(_with_end_marker(text), ArrayType(variant_schema), STRICT_JSON),
    )

    fields = first("values")
    is_complete = (
        (size("values") == 2) & last("values")[END_MARKER] & text.rlike(r"\}\s*+\z")
    )
    type_checks = [
        _matches_declared_type(fields[field.name], field)
        for field in CRAWL_RECORD
        if field.dataType != TEXT
    ]
    status = when(
        is_complete, when(least(*type_checks), "ok").otherwise("mistyped")
    ).otherwise("broken")
    record = F.struct(
        *(
            fields[field.name].try_cast(field.dataType).alias(field.name)
            for field in CRAWL_RECORD
        )
    )
    classified = parsed.withColumn("status", status)
    return classified.select(
        *feed.columns, "status", when(col("status") == "ok", record).alias("record")
    )


def _matches_declared_type(value: Column, field: StructField) -> Column:
    if field.dataType == INT:
        type_matches = (schema_of_variant(value) == "BIGINT") & value.try_cast(
            INT
        ).isNotNull()
    else:
        container_type = (
            "array<variant>"
            if isinstance(field.dataType, ArrayType)
            else "map<string, variant>"
        )
        type_matches = value.try_cast(container_type).isNotNull()
    return value.isNull() | is_variant_null(value) | type_matches


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
