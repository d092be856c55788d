"""Flatten nested crawl records into metadata rows: USD amounts, minutes, sorted tags and the top three actors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from reelyard.crawl.cast import with_top_cast
from reelyard.functions import measures
from reelyard.functions.lists import first, join_tags, last
from reelyard.functions.text import strip, to_double, to_integer
from reelyard.operators.frames import alias_columns, all_not_null
from reelyard.operators.keyed import latest_per_key
from reelyard.operators.skew import lookup_join, estimate_total_bytes
from reelyard.schemas import CRAWL_RECORD, METADATA

MONEY_FIELDS = ["budget", "gross"]


class ExchangeRates:
    """Exchange rates in USD per currency unit. If a code has duplicates, its last line is used."""

    def __init__(self, currency_rates: DataFrame):
        self._rates = latest_per_key(currency_rates, ["code"], ["line_no"]).select(
            "code", "rate"
        )
        self._bytes = estimate_total_bytes(currency_rates, "code", "rate")

    def convert(self, df: DataFrame, text: Column) -> DataFrame:
        """Parse a money string and add `code`, `amount` and `usd`. Symbols and unknown codes are not converted."""
        parsed = df.withColumns(
            {"code": measures.money_prefix(text), "amount": measures.money_amount(text)}
        )
        rate = col("rate")
        updates = {
            "code": when(rate.isNotNull(), col("code")),
            "usd": measures.convert_to_usd(col("amount"), rate),
        }
        converted = lookup_join(parsed, self._rates, ["code"], self._bytes).withColumns(
            updates
        )
        return converted.select(*df.columns, "code", "amount", "usd")


def money_texts(records: DataFrame) -> DataFrame:
    """Return (record_id, field, text) for each non-null budget and gross."""
    money_structs = array(
        *(
            struct(*alias_columns(field=lit(field), text=first(field)))
            for field in MONEY_FIELDS
        )
    )
    return records.select("record_id", inline(money_structs)).filter(
        all_not_null("text")
    )


def duration_text() -> Column:
    """Return the runtime from the technical details section, the last of its two occurrences on a page."""
    return strip(last("duration"))


def runtime_and_ratio_columns() -> list[Column]:
    return alias_columns(
        duration=measures.duration_minutes(duration_text()),
        aspect_ratio=measures.aspect_ratio(col("aspect_ratio")),
    )


def flatten_records(records: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Flatten records into the 27 metadata columns, preceded by any columns outside the crawl schema, such as the id."""
    passthrough_columns = [
        name for name in records.columns if name not in CRAWL_RECORD.names
    ]
    director = col("director_info")
    duration, aspect_ratio = runtime_and_ratio_columns()
    flattened = with_top_cast(records).withColumns(
        {
            "director_name": director["director_name"],
            "director_facebook_likes": when(
                director.isNotNull(),
                measures.like_count(director["director_facebook_likes"]),
            ),
            "movie_facebook_likes": measures.like_count(col("num_facebook_like")),
            "genres": join_tags("genres"),
            "plot_keywords": join_tags("plot_keywords"),
            "language": first("language"),
            "country": first("country"),
            "color": first("color"),
            "content_rating": strip(first("content_rating")),
            "title_year": to_integer("title_year", "int"),
            "imdb_score": to_double(first("imdb_score")),
            "duration": duration,
            "aspect_ratio": aspect_ratio,
        }
    )
    for field in MONEY_FIELDS:
        flattened = (
            rates.convert(flattened, first(field))
            .withColumn(field, col("usd"))
            .select(*passthrough_columns, *METADATA.names)
        )
    return flattened
