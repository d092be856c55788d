"""Tests for the queries on stored pages and widgets, compared with a reference DOM traversal."""

import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache, partial

import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from reelyard.crawl import pages, queries
from reelyard.crawl.pages import LIST_FIELDS, SCALAR_FIELDS
from reelyard.crawl.sql import TOP_CAST
from reelyard.metadata.sql import CLEAN_METADATA
from reelyard.operators import markup
from reelyard.operators.frames import literal_table
from reelyard.operators.markup import Selector, select_from_html
from reelyard.plans import crawl as jobs
from reelyard.plans.sql import FLAT_RECORDS
from reelyard.ratings.sql import RATED_MOVIES
from reelyard.schemas import CRAWL_RECORD
from reelyard.sources.warehouse import Warehouse
from tests import plain
from tests.helpers import (
    assert_same_rows,
    select_columns,
    collect_rows,
    run_sql,
    read_input_rows,
    write_inputs,
)
from tests.odd_rows import generate_edge_case_tables
from tests.plain import find_id, tag


def get_cast_rows(inputs):
    return [
        record
        | actor
        | {"position": position, "person_id": find_id(actor["actor_link"], "nm")}
        for record in plain.page_records(inputs)
        for position, actor in enumerate(record["cast_info"], start=1)
    ]


def test_scalar_fields(spark, inputs):
    assert_same_rows(
        queries.page_scalar_fields(spark, inputs),
        select_columns(plain.page_records(inputs), "page_id", *SCALAR_FIELDS),
    )


def test_list_fields(spark, inputs):
    expected = [
        {
            "page_id": record["page_id"],
            "field": field,
            "position": position,
            "value": value,
        }
        for record in plain.page_records(inputs)
        for field in LIST_FIELDS
        for position, value in enumerate(record[field], start=1)
    ]
    assert_same_rows(queries.page_list_fields(spark, inputs), expected)


def test_cast(spark, inputs):
    expected = select_columns(
        get_cast_rows(inputs),
        "page_id",
        "position",
        "actor_name",
        "actor_link",
        "person_id",
    )
    assert_same_rows(queries.page_cast(spark, inputs), expected)


def test_director(spark, inputs):
    expected = []
    for record in plain.page_records(inputs):
        name, link = (
            (record["director_info"] or {}).get(field)
            for field in ("director_name", "director_link")
        )
        expected.append(
            {
                "page_id": record["page_id"],
                "director_name": name,
                "director_link": link,
                "person_id": find_id(link, "nm"),
            }
        )
    assert_same_rows(queries.page_director(spark, inputs), expected)


def test_repair_selectors(spark, inputs):
    selector_chains = {
        "movie_title": [tag("h1", itemprop="name")],
        "user_reviews": [
            tag("span"),
            lambda a: a.tagName == "a" and a.getAttribute("href").startswith("reviews"),
        ],
        "billed_cast": [
            lambda td: tag("td", class_="itemprop")(td)
            and any(
                map(tag("table", class_="cast_list"), plain.get_self_and_ancestors(td))
            ),
            tag("a"),
        ],
    }
    expected = []
    for row in read_input_rows(inputs, "title_pages"):
        page = plain.Page(row["html"] or "")
        for field, chain in selector_chains.items():
            values = [
                page.content_of(element).strip()
                for element in page.elements
                if plain.matches_selector_chain(element, chain)
            ]
            expected += [
                {"page_id": row["page_id"], "field": field, "position": n, "value": v}
                for n, v in enumerate(values, 1)
            ]
    assert_same_rows(queries.reextract_with_selectors(spark, inputs), expected)


def test_widget_likes(spark, inputs):
    expected = select_columns(
        plain.read_unique_widgets(inputs),
        "widget_id",
        "entity_id",
        "likes_text",
        "likes",
    )
    assert_same_rows(queries.widget_likes(spark, inputs), expected)


def test_latest_likes(spark, inputs):
    expected = [
        history[-1] | {"readings": len(history)}
        for history in plain.get_readings_by_entity(inputs).values()
    ]
    assert_same_rows(queries.latest_entity_likes(spark, inputs), expected)


def test_likes_as_of_fetch(spark, inputs):
    readings = plain.get_readings_by_entity(inputs)
    expected = []
    for cast_row in get_cast_rows(inputs):
        cutoff = cast_row["fetched_at"] + timedelta(hours=1)
        eligible = [
            reading
            for reading in readings[cast_row["person_id"]]
            if reading["fetched_at"] <= cutoff
        ]
        expected.append(
            cast_row
            | (eligible[-1] if eligible else {"widget_id": None, "likes": None})
        )
    result_df = queries.cast_likes_as_of_fetch(spark, inputs)
    assert_same_rows(
        result_df,
        select_columns(
            expected, "page_id", "position", "person_id", "widget_id", "likes"
        ),
    )


def test_extraction_health(spark, inputs):
    daily_counts = defaultdict(Counter)
    for page in read_input_rows(inputs, "title_pages"):
        record = plain.parse_page_record(page["url"], page["html"] or "", {})
        indicators = {
            "fetches": True,
            "failed": page["html"] is None,
            "with_title": record["movie_title"] is not None,
            "with_year": record["title_year"] is not None,
            "with_votes": record["num_voted_users"] is not None,
            "with_genres": record["genres"],
            "with_budget": record["budget"],
            "with_cast": record["cast_info"],
            "with_director": record["director_info"],
        }
        daily_counts[page["fetched_at"].date()].update(
            {name: int(bool(value)) for name, value in indicators.items()}
        )
    assert_same_rows(
        queries.extraction_health(spark, inputs),
        [{"fetch_date": day, **counts} for day, counts in daily_counts.items()],
    )


def test_page_changes(spark, inputs):
    latest_by_title, expected = {}, []
    for record in plain.page_records(inputs):
        title_id = find_id(record["movie_imdb_link"], "tt")
        if title_id and record["movie_title"] is not None:
            previous, latest_by_title[title_id] = (
                latest_by_title.get(title_id, record),
                record,
            )
            ids = {
                "page_id": record["page_id"],
                "title_id": title_id,
                "previous_page_id": previous["page_id"],
            }
            for field in SCALAR_FIELDS:
                old, new = (
                    None if page[field] is None else str(page[field])
                    for page in (previous, record)
                )
                expected += [
                    ids | {"field": field, "old_value": old, "new_value": new}
                ] * (old != new)
    assert_same_rows(queries.page_changes(spark, inputs), expected)


def test_records_are_written_nested_and_returned_flattened(spark, inputs, tmp_path):
    result_df = jobs.extract_title_records(spark, inputs, str(tmp_path))
    records = plain.page_records(inputs)
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).page_records.read(),
        select_columns(records, *CRAWL_RECORD.names),
    )

    cast_fields = {
        "actor_names": "actor_name",
        "actor_links": "actor_link",
        "actor_likes": "actor_facebook_likes",
    }
    expected = [
        dict.fromkeys(result_df.columns)
        | record
        | (record["director_info"] or {})
        | {field: "|".join(record[field]) for field in LIST_FIELDS}
        | {
            name: "|".join(actor[field] or "" for actor in record["cast_info"])
            for name, field in cast_fields.items()
        }
        for record in records
    ]
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))


def test_pages_to_metadata_matches_extract_flatten_load_steps(spark, inputs, tmp_path):
    records = plain.page_records(inputs)
    flat_rows = run_sql(
        FLAT_RECORDS,
        inputs,
        crawl_records=[record | {"record_id": n} for n, record in enumerate(records)],
    )
    lines = [
        row | {"page_id": records[row["record_id"]]["page_id"]}
        for row in sorted(flat_rows, key=lambda row: row["record_id"])
    ]
    assert_same_rows(
        jobs.pages_to_metadata(spark, inputs, str(tmp_path)),
        plain.load_lines_with_sql(CLEAN_METADATA, inputs, lines, "page_id"),
    )

    untitled_ids = {
        record["page_id"]
        for record in records
        if not (record["movie_title"] or "").strip()
    }
    assert {
        row.source_id
        for row in Warehouse(spark, str(tmp_path)).rejected_pages.read().collect()
    } == untitled_ids


def test_refresh_cast_likes(spark, inputs, tmp_path):
    readings = plain.get_readings_by_entity(inputs)
    records = read_input_rows(inputs, "crawl_records")
    refresh_counts = Counter()
    for record in records:
        for actor in filter(None, record["cast_info"] or []):
            if history := readings[find_id(actor["actor_link"], "nm")]:
                actor["actor_facebook_likes"] = history[-1]["likes_text"]
                refresh_counts[record["record_id"]] += 1
    expected = {
        row["record_id"]: {
            "record_id": row["record_id"],
            "cast_size": len(row["cast_info"] or []),
            "refreshed": refresh_counts[row["record_id"]],
        }
        for row in records
    }
    for prefix, ranked in (
        ("old", run_sql(TOP_CAST, inputs)),
        ("new", run_sql(TOP_CAST, inputs, crawl_records=records)),
    ):
        for row in ranked:
            expected[row["record_id"]] |= {
                f"{prefix}_total": row["cast_total_facebook_likes"],
                f"{prefix}_lead": row["actor_1_name"],
            }

    assert_same_rows(
        jobs.refresh_cast_likes(spark, inputs, str(tmp_path)), list(expected.values())
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).refreshed_records.read(bookkeeping=True),
        records,
    )


def test_resumed_crawl_lists_only_missing_pages(spark, inputs, tmp_path):
    def parse_imdb_id(link):
        return int((find_id(link, "tt") or "tt-1")[2:])

    titled_records = [
        record
        for record in plain.page_records(inputs)
        if record["movie_title"] is not None
    ]
    crawled = (
        titled_records
        + read_input_rows(inputs, "movie_metadata")
        + read_input_rows(inputs, "crawl_records")
    )
    rated_ids = {row["imdbid"] for row in run_sql(RATED_MOVIES, inputs)} - {None}
    attempts = defaultdict(list)
    for page in read_input_rows(inputs, "title_pages"):
        attempts[parse_imdb_id(page["url"])].append(page["fetched_at"])
    expected = [
        {
            "imdbid": imdb_id,
            "url": f"http://films.example/title/tt{imdb_id:07d}/?ref_=fn_tt_tt_1",
            "attempts": len(attempts[imdb_id]),
            "last_attempt_at": max(attempts[imdb_id], default=None),
        }
        for imdb_id in rated_ids
        - {parse_imdb_id(row["movie_imdb_link"]) for row in crawled}
    ]
    assert expected
    assert_same_rows(jobs.resume_crawl(spark, inputs, str(tmp_path)), expected)
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).remaining_urls.read(),
        [{"imdbid": row["url"]} for row in expected],
    )


def test_extraction_matches_reference_on_malformed_html(spark):
    """Fuzz extraction with synthetic pages whose tags are randomly dropped, duplicated and moved."""
    rng = random.Random(6)
    source_pages = [
        page for *_, page in generate_edge_case_tables()["title_pages"] if page
    ]
    malformed_pages = []
    for _ in range(400):
        tokens = re.findall(
            r"""<script>.*?</script>|<!--.*?-->|<(?:"[^"]*"|[^>])*>|[^<]+""",
            rng.choice(source_pages),
        )
        for _ in range(15):
            tokens[rng.randrange(len(tokens))] = rng.choice(["", rng.choice(tokens)])
        malformed_pages.append("".join(tokens))
    rows = [(str(index), html) for index, html in enumerate(malformed_pages)]
    extracted_df = pages.extract_fields(
        literal_table(spark, rows, "movie_imdb_link string, html string")
    )
    assert_same_rows(
        extracted_df, [plain.parse_page_record(link, html, {}) for link, html in rows]
    )


def test_extraction_does_not_fail_on_random_input(spark):
    rng = random.Random(7)
    fragments = [
        *"<<>>/=\"' \n!?-&#;\x00\xa0a1",
        "<a ",
        "</",
        "<h4>Budget:",
        "<!--",
        "<script",
        "&#x",
    ]
    fuzzed_rows = [("".join(rng.choices(fragments, k=40)),) for _ in range(5000)]
    assert len(
        collect_rows(
            pages.extract_fields(literal_table(spark, fuzzed_rows, "html string"))
        )
    ) == len(fuzzed_rows)


def test_unmatched_end_tags_parse_in_linear_time():
    start_time = time.process_time()
    markup._Page(
        "<p>x" * 40_000 + "</b>y" * 40_000, cache(partial(markup._read_tag, []))
    )
    assert time.process_time() - start_time < 1


def test_default_selector_can_be_overridden(spark):
    page_df = literal_table(
        spark, [('<span><a href="externalreviews">4 critic</a></span>',)], "html string"
    )
    overrides = {"num_user_for_reviews": Selector("span > a[href^=reviews]")}
    assert pages.extract_fields(page_df, list(overrides)).first()[0] == 4
    assert pages.extract_fields(page_df, list(overrides), overrides).first()[0] is None


@pytest.mark.parametrize(
    "html, selector, expected",
    [
        (
            "<a href=x.pdf>1</a><a href='y.htm'>2</a><a>3</a>",
            Selector("a[href$=.pdf]"),
            ["1"],
        ),
        ("<a href>1</a><a>2</a>", Selector("*[href]"), ["1"]),
        ("<a title='x y'>1</a>", Selector('A[TITLE="x y"]'), ["1"]),
        ("<a href='?a=1&amp;b=2'>", Selector("a", "@href"), ["?a=1&b=2"]),
        ("<p>cut <a href='x", Selector("p", "content"), ["cut "]),
        ("<p>open <!-- comment <b>", Selector("p", "content"), ["open "]),
        ("<p>a<![if x]>b</></p>", Selector("p"), ["ab"]),
        ("<b>" * 20_000 + "deep", Selector("b > b"), ["deep"]),
        (
            "<script-loader></script-loader><style-box>a</style-box><p>b",
            Selector("p"),
            ["b"],
        ),
        ("<a " * 20_000, Selector("a"), []),
        ("<p>&#" + "9" * 5000 + ";&#xD800;", Selector("p"), ["\ufffd\ufffd"]),
    ],
    ids=range(11),
)
def test_select_from_html_handles_malformed_markup(spark, html, selector, expected):
    pages_df = literal_table(spark, [(html,), (None,)], "html string")
    assert_same_rows(
        collect_rows(select_from_html(pages_df, {"found": selector})),
        [{"found": expected}, {"found": None}],
    )


@pytest.mark.parametrize("css", ["", "a.wide", "a + b", "a:first-child", "a, b", "a >"])
def test_unsupported_selectors_raise_on_construction(css):
    with pytest.raises(ValueError):
        Selector(css)


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Record the size in bytes of each Arrow batch sent to Python, with the session's batch byte limit unset."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def instrumented_map_in_arrow(df, func, schema):
        def record_size(batch):
            sizes.add([batch.nbytes])
            return batch

        return map_in_arrow(df, lambda batches: func(map(record_size, batches)), schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return sizes


def test_select_from_html_limits_arrow_batch_size(spark, batch_sizes):
    pages_df = spark.range(0, 800, numPartitions=4).selectExpr(
        "concat('<p>', id, repeat('x', 100000)) AS html"
    )
    assert (
        select_from_html(pages_df, {"found": Selector("p")})
        .where("length(found[0]) > 100000")
        .count()
        == 800
    )
    assert max(batch_sizes.value) < 8 * 2**20


@pytest.fixture
def long_crawl(tmp_path):
    # Synthetic responses: 60 MB each of pages and widgets containing only filler.
    responses = [
        {
            "page_id": n,
            "widget_id": n,
            "url": f"/title/tt{n:07}/",
            "html": f"<p>{n}{'x' * 100_000}",
        }
        for n in range(600)
    ]
    return write_inputs(
        tmp_path, title_pages=responses, like_widgets=responses, currency_rates=[]
    )


def test_record_extraction_reads_pages_and_widgets_in_small_batches(
    spark, long_crawl, batch_sizes
):
    assert jobs.extract_title_records(spark, long_crawl).count() == 600
    assert max(batch_sizes.value) < 8 * 2**20


def test_metadata_repair_reads_pages_and_widgets_in_small_batches(
    spark, long_crawl, batch_sizes
):
    assert jobs.repair_page_metadata(spark, long_crawl).count() == 0
    assert max(batch_sizes.value) < 8 * 2**20


def test_metadata_repair_parses_each_page_once(spark, tmp_path, batch_sizes):
    # Synthetic pages: 2 MB in total, containing only filler.
    page_rows = [
        {"page_id": n, "url": f"/title/tt{n:07}/", "html": f"<p>{n}{'x' * 100_000}"}
        for n in range(20)
    ]
    jobs.repair_page_metadata(
        spark,
        write_inputs(
            tmp_path, title_pages=page_rows, like_widgets=[], currency_rates=[]
        ),
    )
    assert 2_000_000 < sum(batch_sizes.value) < 2_100_000


@pytest.mark.parametrize(
    "last_id", [6, 1], ids=["copies", "different pages with one id"]
)
def test_metadata_repair_writes_same_tables_as_two_separate_runs(
    spark, tmp_path, last_id
):
    # Synthetic pages and widgets. Each title matches the default selector, the repair selector, or both.
    both_html = '<div class="title_wrapper"><h1 itemprop="name">{}</h1></div>'
    default_html = '<div class="title_wrapper"><h1>{}</h1></div>'
    repair_html = '<h1 itemprop="name">{}</h1>'
    cast_html = '<table class="cast_list"><tbody><tr class="odd"><td class="itemprop"><a href="/name/nm0000001/">'
    cast_html += '<span class="itemprop">Someone'
    rows = [
        (1, both_html.format("Kept")),
        (2, default_html.format("Lost")),
        (3, repair_html.format("Found")),
        (4, None),
        (5, ""),
    ]
    rows += [
        *rows[:3],
        (None, both_html.format("Without an id")),
        (last_id, both_html.format("Recast") + cast_html),
    ]
    likes = {"tt0000001": 12, "nm0000001": 34}
    inputs = write_inputs(
        tmp_path,
        title_pages=[
            {"page_id": n, "url": "/title/tt0000001/", "html": html} for n, html in rows
        ],
        like_widgets=[
            {"url": entity, "html": f'<p id="u_0_2"><span>{n} likes'}
            for entity, n in likes.items()
        ],
        currency_rates=[],
    )
    combined = Warehouse(spark)
    separate = Warehouse(spark)
    changes_df = jobs.repair_page_metadata(spark, inputs, combined.location)
    assert {row.movie_title: row.action for row in changes_df.collect()}.items() >= {
        ("Lost", "deleted"),
        ("Found", "inserted"),
        ("Recast", "updated"),
    }
    for selectors in (pages.NO_REPAIRS, pages.RECORD_REPAIRS):
        jobs.pages_to_metadata(spark, inputs, separate.location, selectors)
    for actual, expected in (
        (combined.metadata, separate.metadata),
        (combined.rejected_pages, separate.rejected_pages),
    ):
        assert_same_rows(actual.read(True), expected.read(True))
        assert_same_rows(
            actual.read(True, actual.current()[-1]),
            expected.read(True, expected.current()[-1]),
        )


@pytest.fixture
def held_bytes(spark, monkeypatch):
    """Record the bytes of Python heap memory a task retains after each batch."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    heap_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def instrumented_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            # A worker's first Arrow conversion imports pandas; trigger it now to exclude it from the measurement.
            pa.array([[""]], pa.list_(pa.string()))
            tracemalloc.start()
            try:
                for batch in func(batches):
                    heap_sizes.add([tracemalloc.get_traced_memory()[0]])
                    yield batch
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return heap_sizes


@pytest.fixture
def illustrated_crawl(tmp_path):
    # Synthetic pages: each has a 100 kB inline image containing only filler.
    template = (
        '<h1 itemprop="name">Film {0}</h1><img src="data:image/png;base64,{0}'
        + "A" * 100_000
        + '">'
    )
    page_rows = [
        {"page_id": n, "url": f"/title/tt{n:07}/", "html": template.format(n)}
        for n in range(1_000)
    ]
    return write_inputs(
        tmp_path, title_pages=page_rows, like_widgets=[], currency_rates=[]
    )


def test_record_extraction_does_not_retain_large_tags_across_pages(
    spark, illustrated_crawl, held_bytes
):
    assert jobs.extract_title_records(spark, illustrated_crawl).count() == 1_000
    assert max(held_bytes.value) < 24 * 2**20


def test_metadata_repair_frees_extracted_text_after_each_batch(
    spark, tmp_path, batch_sizes, held_bytes
):
    """The input batch arrives as Python bytes, so it is excluded. No other large object may outlive extraction."""
    # Synthetic pages: each has a 100 kB keyword containing only filler.
    template = '<a><span itemprop="keywords">{}' + "x" * 100_000 + "</span></a>"
    page_rows = [
        {"page_id": n, "url": f"/title/tt{n:07}/", "html": template.format(n)}
        for n in range(200)
    ]
    inputs = write_inputs(
        tmp_path, title_pages=page_rows, like_widgets=[], currency_rates=[]
    )
    assert jobs.repair_page_metadata(spark, inputs).count() == 0
    assert max(held_bytes.value) - max(batch_sizes.value) < 2 * 2**20
