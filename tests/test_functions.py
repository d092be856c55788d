"""Example-based tests for the column expressions."""

import sys
import unicodedata

import pytest
from pyspark.sql.functions import col

from reelyard.crawl.cast import with_top_cast
from reelyard.crawl.normalize import ExchangeRates
from reelyard.functions import ascii, links, lists, measures, text
from reelyard.operators.frames import literal_table
from reelyard.ratings.stars import star_class
from reelyard.schemas import INPUTS
from tests.helpers import make_arrow_table, collect_rows

TEXT_EXAMPLES = {
    text.strip: {
        " a b\xa0": "a b",
        "\x1c\t\u3000a\x85\r\n": "a",
        "\u200ba": "\u200ba",
        " ": "",
        None: None,
    },
    text.to_integer: {
        "007": 7,
        "+7": None,
        "98.0": None,
        "9" * 19: None,
        " 1\xa0\x1f": 1,
        "\x001": None,
        "２": None,
        "": None,
    },
    text.to_double: {
        "7": 7.0,
        "7.": 7.0,
        ".5": 0.5,
        ".": None,
        "1e3": None,
        "NaN": None,
        "1d": None,
        "9" * 400: None,
    },
    text.grouped_count: {
        " 2,238 ": 2238,
        "many": None,
        "3,000,000,000": None,
        None: None,
    },
    text.digit_shape: {"12.5K": "9.9K", "One": "One"},
    measures.like_count: {
        "43K": 43000,
        "812": 812,
        **dict.fromkeys(["8.5K", "1,234", "1M", "43k", "K", "", None], 0),
    },
    measures.money_amount: {
        "$12,000,000": 12_000_000,
        "$1.5": 15,
        "": 0,
        " ,\xa0": 0,
        "n/a": None,
        None: None,
    },
    measures.duration_minutes: {
        **{
            "2h 49min": 169,
            "169 min": 169,
            "2h": 120,
            "1,440 min": 1440,
            "1h 5 h 3min": 60,
            "": 0,
        },
        **dict.fromkeys(["90", "45 min (with intro)", "2H", "99999999h", None]),
    },
    measures.aspect_ratio: {
        "2.35 : 1": 2.35,
        "16:9": 16.0,
        "1.85 wide": 1.85,
        "1,85": None,
        "wide": None,
        "": None,
    },
    links.entity_id: {
        "/name/nm0000007/?x": "nm0000007",
        "/tt42/tt12345678": "tt12345678",
        "/TT0000042/": None,
        None: None,
    },
    links.metadata_imdbid: {
        "/title/tt0000042/?x": 42,
        "/tt7/a": 7,
        "/title/tt0000042/": None,
        "/tt42/a/b": None,
    },
    links.widget_url: {
        "nm0000007": "https://likes.example/widget?href=http%3A%2F%2Ffilms.example%2Fname%2Fnm0000007%2F",
        "co0000007": None,
    },
    ascii.fold_to_ascii: {
        "Søren’s ﬁancée\xa0": "Soren's fiancee ",
        "Ǽß": "AEss",
        "я😀": "??",
        "plain": "plain",
        None: None,
    },
    ascii.drop_non_ascii: {"Søren😀": "Sren"},
    ascii.lower_ascii: {"RÉ": "rÉ"},
    lists.split_tags: {"B||A|B": ["B", "A"], "": [], None: []},
}


def evaluate(spark, function, values, data_type="string"):
    df = literal_table(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(function(col("value")).alias("result")))
    ]


@pytest.mark.parametrize(
    "function", TEXT_EXAMPLES, ids=lambda function: function.__name__
)
def test_text_examples(spark, function):
    examples = TEXT_EXAMPLES[function]
    assert dict(zip(examples, evaluate(spark, function, examples))) == examples


def test_list_examples(spark):
    values = [
        ["Drama", "Action"],
        [" Drama", "Action", None],
        ["  ", " 1.85 : 1 "],
        [None],
        [],
        None,
    ]
    assert evaluate(spark, lists.join_tags, values, "array<string>") == [
        "Action|Drama",
        "Drama|Action",
        "|1.85 : 1",
        None,
        None,
        None,
    ]
    assert evaluate(spark, lists.first_non_blank, values, "array<string>") == [
        "Drama",
        "Drama",
        "1.85 : 1",
        "",
        "",
        "",
    ]
    assert evaluate(spark, lists.last, values, "array<string>") == [
        "Action",
        None,
        " 1.85 : 1 ",
        None,
        None,
        None,
    ]


def test_star_class_rounds_half_up(spark):
    assert evaluate(spark, star_class, [0.5, 2.5, 3.25, 4.5, 2.4999], "double") == [
        1,
        3,
        3,
        5,
        2,
    ]


def test_imdb_id_round_trips_through_title_url(spark):
    ids = [0, 42, 12_345_678, 2**63 - 1, None]
    assert (
        evaluate(spark, links.title_url, ids, "bigint")[1]
        == "http://films.example/title/tt0000042/?ref_=fn_tt_tt_1"
    )
    assert (
        evaluate(
            spark,
            lambda imdb_id: links.metadata_imdbid(links.title_url(imdb_id)),
            ids,
            "bigint",
        )
        == ids
    )


def test_ascii_folding_matches_python_on_unicode_3_2_characters(spark):
    def fold(character):
        base_chars = [
            c
            for c in unicodedata.normalize("NFKD", character)
            if unicodedata.category(c) != "Mn"
        ]
        return "".join(
            ascii.TRANSLITERATIONS.get(c, c if c.isascii() else "?") for c in base_chars
        )

    characters = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Cs", "Co", "Lo")
    ]
    assert evaluate(spark, ascii.fold_to_ascii, characters) == list(
        map(fold, characters)
    )


def test_usd_conversion_uses_last_rate_and_truncates(spark):
    rate_rows = [(1, "GBP", 9.0), (2, "SBD", 0.12754), (3, "GBP", 1.25834)]
    rates = ExchangeRates(literal_table(spark, rate_rows, INPUTS["currency_rates"]))
    expected = {
        "GBP 1,000,000": 1258340,
        "SBD 1,000,000": 127539,
        "€3,000": 3000,
        "XYZ 500": 500,
        f"GBP {2**63 - 1}": None,
    }
    amounts_df = literal_table(spark, [(amount,) for amount in expected], "text string")
    assert (
        dict(rates.convert(amounts_df, col("text")).select("text", "usd").collect())
        == expected
    )


def test_top_cast_keeps_list_order_on_ties(spark):
    cast = [
        {"actor_name": name, "actor_facebook_likes": likes}
        for name, likes in zip("ABCD", ["900", "2K", "8.5K", "900"])
    ]
    top_cast = with_top_cast(
        spark.createDataFrame(make_arrow_table("crawl_records", [{"cast_info": cast}]))
    ).first()
    assert top_cast.cast_total_facebook_likes == 3800
    assert (top_cast.actor_1_name, top_cast.actor_2_name, top_cast.actor_3_name) == (
        "B",
        "A",
        "D",
    )
