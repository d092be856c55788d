"""Resumable end-to-end pipeline from raw inputs to stored predictions."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelyard.crawl.normalize import ExchangeRates, flatten_records
from reelyard.crawl.pages import NO_REPAIRS, Selectors
from reelyard.functions.links import SITE_ROOT
from reelyard.operators.frames import union_all, add_missing_keys
from reelyard.plans.crawl import extract_title_records, read_crawl
from reelyard.plans.metadata import load_upcoming, store_metadata
from reelyard.plans.ratings import load_rated_movies
from reelyard.plans.scoring import store_labelled, store_predictions
from reelyard.ratings.stars import build_seed_urls
from reelyard.session import run_concurrently
from reelyard.sources import paths
from reelyard.sources.inputs import Inputs, read_input
from reelyard.sources.tables import Table
from reelyard.sources.warehouse import Warehouse, with_lineage

STAGES = [
    "rated_movies",
    "crawl_urls",
    "page_records",
    "flat_records",
    "metadata",
    "upcoming",
    "labelled",
    "predictions",
]

log = logging.getLogger(__name__)


def run_all_stages(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    skip_crawl: bool = False,
    selectors: Selectors = NO_REPAIRS,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Run every stage whose output is missing or stale, and return the row count of each stage's output.

    Each stage reads the stored outputs of its upstream stages; independent stages run concurrently.
    With `skip_crawl` no pages or records are read: the metadata comes from the flat file, and from the flat
    records of an earlier run if there are any.
    """
    stored = Warehouse(spark, target)
    output_tables = [getattr(stored, name) for name in STAGES]
    for table in output_tables:
        table.create()

    def run_ratings_stages() -> None:
        _run_if_stale(
            stored.rated_movies,
            lambda: load_rated_movies(spark, inputs, stored.location, site_root),
        )
        _run_if_stale(
            stored.crawl_urls,
            lambda: stored.crawl_urls.overwrite(
                build_seed_urls(stored.rated_movies.read(), site_root)
            ),
        )

    def run_metadata_stages() -> None:
        if not skip_crawl:
            extract = partial(
                extract_title_records,
                spark,
                inputs,
                stored.location,
                selectors,
                site_root,
            )
            _run_if_stale(stored.page_records, extract)
            _run_if_stale(
                stored.flat_records,
                lambda: _store_flat_records(stored, inputs),
                stored.page_records,
            )
        _run_if_stale(
            stored.metadata,
            lambda: _store_all_metadata(stored, inputs),
            stored.flat_records,
        )

    def run_upcoming_stage() -> None:
        _run_if_stale(
            stored.upcoming, lambda: load_upcoming(spark, inputs, stored.location)
        )

    run_concurrently(
        spark, [run_metadata_stages, run_ratings_stages, run_upcoming_stage]
    )
    _run_if_stale(
        stored.labelled,
        lambda: store_labelled(stored),
        stored.rated_movies,
        stored.metadata,
    )
    _run_if_stale(
        stored.predictions,
        lambda: store_predictions(stored),
        stored.labelled,
        stored.upcoming,
    )

    rows = union_all(
        *(
            table.read().select(lit(table.name).alias("stage"))
            for table in output_tables
        )
    )
    return add_missing_keys(
        rows.groupBy("stage").agg(count("*").alias("row_count")),
        "stage",
        STAGES,
        zeros=["row_count"],
    )


def _run_if_stale(
    output: Table, run_stage: Callable[[], object], *sources: Table
) -> None:
    """Run a stage unless its output exists and was built from the current versions of its source tables."""
    versions = [
        max((version.number for version in source.current()), default=0)
        for source in sources
    ]
    marker_path = f"{output.path}/_built_from/{'-'.join(map(str, versions))}"
    sources_unchanged = not sources or paths.exists(output.spark, marker_path)
    if sources_unchanged and output.exists():
        log.info("%s is finished already", output.name)
        return
    log.info("Building %s", output.name)
    run_stage()
    if not sources_unchanged:
        paths.write_text_file(output.spark, marker_path)


def _store_flat_records(stored: Warehouse, inputs: Inputs) -> None:
    crawl_records, rates = read_crawl(stored, inputs, "crawl_records", "currency_rates")
    flattened = flatten_records(
        union_all(stored.page_records.read(bookkeeping=True), crawl_records),
        ExchangeRates(rates),
    )
    stored.flat_records.overwrite(
        with_lineage(flattened, as_of="fetched_at", source_id="record_id")
    )


def _store_all_metadata(stored: Warehouse, inputs: Inputs) -> None:
    lines = read_input(stored.spark, inputs, "movie_metadata")
    store_metadata(stored, lines, stored.flat_records.read(bookkeeping=True))
