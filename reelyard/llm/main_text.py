"""Main text extraction from web pages by per-host template inference (Arasu and Garcia-Molina, SIGMOD 2003).

1. Tokenise each page into elements and text blocks, each identified by its path from the root.
2. Group tokens into equivalence classes by occurrence vector, the token's count on each page of its host. Vectors
   are compared by a sum of hashes, which allows partial aggregation before the shuffle.
3. Build the template from the valid classes: those that are frequent, contain markup, and are nested in valid
   classes. Their texts are the host's static text, and their elements delimit the slots for page content. The
   class of a heavily duplicated article is not treated as static text, and its texts are counted once.
4. Select the slot with the most page-unique text as the article. Return its blocks, excluding static text, nested
   slots with only links or repeated content, and anything the markup itself marks as boilerplate.

If a host has too few pages to infer a template, slots are weighted by the page's own text.

Edge cases:
- Null or empty html produces an empty text.
- Pages whose url is null or has no host are grouped under an empty host name.
- Every input row produces one output row, regardless of page_id, and duplicate rows get identical texts.
- Ties between equally weighted slots go to the first slot.
- Empty input produces empty output, and extra columns are ignored.
"""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from reelyard.llm.batches import slice_by_bytes
from reelyard.llm.page_outline import Outline, read_tag
from reelyard.llm.page_template import (
    TemplateToken,
    article_blocks,
    build_template,
    find_page_headline,
)
from reelyard.llm.tables import attach
from reelyard.operators.frames import (
    prepare_for_python_tasks,
    materialize,
    materialize_as_table,
    alias_columns,
)

# A class is frequent if it occurs on at least this many pages and this fraction of its host's pages. The fraction
# also bounds the template size at 20 times the token count of an average page.
MIN_PAGES = 3
MIN_SHARE = 0.05

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_TOKEN_COLUMNS = ("token", "parent", "occurrences", "chars", "weight", "headlines")


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer each host's template and return (host, template) rows.

    A template lists the tokens of the frequent classes that contain markup, along with their slot statistics.
    """
    tokens = _prepare_pages(pages).select(
        "host", "html", xxhash64("page_id", "html").alias("page")
    )
    tokens = tokens.mapInArrow(
        _tokenise,
        f"host string, page long, {', '.join(f'{c} long' for c in _TOKEN_COLUMNS)}",
    )
    vector = F.sum(xxhash64("page", "occurrences").cast("decimal(20, 0)"))
    token_stats = tokens.groupBy("host", "token", "parent", "chars").agg(
        *alias_columns(
            vector=vector,
            pages=count("*"),
            occurrences=F.sum("occurrences"),
            weight=F.max("weight"),
        ),
        F.sum("headlines").alias("headlines"),
    )
    # Most texts are infrequent and only contribute to their slot's totals, so aggregate them under a null token.
    frequent = when(
        col("pages") >= MIN_PAGES,
        struct("token", "vector", "pages", "occurrences", "headlines"),
    )
    summary = token_stats.groupBy("host", "parent", frequent.alias("frequent")).agg(
        *alias_columns(
            chars=F.sum(col("chars") * col("occurrences")), weight=F.sum("weight")
        )
    )
    summary = materialize_as_table(summary).select(
        "host", "parent", "frequent.*", "chars", "weight"
    )
    slot_stats = summary.groupBy(col("parent").alias("token")).agg(
        *alias_columns(held_chars=F.sum("chars"), held_weight=F.sum("weight"))
    )

    page_counts = materialize(
        summary.groupBy("host").agg(F.max("pages").alias("host_pages"))
    )
    members = attach(summary, page_counts, ["host"]).filter(
        col("pages") >= MIN_SHARE * col("host_pages")
    )
    has_markup = bool_or(col("chars") == 0).over(Window.partitionBy("host", "vector"))
    members = members.withColumn("has_markup", has_markup).filter("has_markup")
    members = members.join(slot_stats, "token", "left").fillna(
        0, ["held_chars", "held_weight"]
    )
    return materialize(
        members.groupBy("host").agg(
            collect_list(struct(*TemplateToken._fields)).alias("template")
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, url, text) per page, where text is the article's blocks joined by newlines.

    `templates` may come from an earlier crawl of the same hosts; by default they are inferred from `pages`.
    """
    templates = infer_templates(pages) if templates is None else templates
    with_templates = attach(_prepare_pages(pages), templates, ["host"], "left")
    return with_templates.mapInArrow(_extract, "page_id long, url string, text string")


def _prepare_pages(pages: DataFrame) -> DataFrame:
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST, 1)
    columns = alias_columns(
        page_id=col("page_id").cast("long"), host=host, html=coalesce("html", lit(""))
    )
    return prepare_for_python_tasks(pages.select("url", *columns))


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tag_reader = lru_cache(maxsize=4096)(read_tag)
    for batch in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["html"])
    ):
        tokens, row_indices = [], []
        for row_idx, (host, html) in enumerate(
            zip(batch["host"].to_pylist(), batch["html"].to_pylist())
        ):
            page = Outline(host, html, tag_reader)
            page_tokens = {
                node.token: (page.elements[node.parent].token, 0, 0, 0)
                for node in page.elements
            }
            headline = find_page_headline(page)
            for element, token, text, weight in page.blocks:
                is_headline = headline is not None and token == headline.token
                page_tokens[token] = (
                    page.elements[element].token,
                    len(text),
                    weight,
                    int(is_headline),
                )
            counts = Counter(node.token for node in page.elements + page.blocks)
            tokens += [
                (token, parent, counts[token], *stats)
                for token, (parent, *stats) in page_tokens.items()
            ]
            row_indices += [row_idx] * len(page_tokens)
        page_columns = {
            name: batch[name].take(row_indices) for name in ("host", "page")
        }
        yield pa.record_batch(
            page_columns | dict(zip(_TOKEN_COLUMNS, map(list, zip(*tokens))))
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tag_reader = lru_cache(maxsize=4096)(read_tag)
    for batch in batches:
        templates = {}
        for chunk in (batch[rows] for rows in slice_by_bytes(batch["html"])):
            texts = []
            for host, html, members in zip(
                chunk["host"].to_pylist(), chunk["html"].to_pylist(), chunk["template"]
            ):
                if host not in templates:
                    templates[host] = build_template(
                        [TemplateToken(**member) for member in members.as_py() or []]
                    )
                blocks = article_blocks(
                    Outline(host, html, tag_reader), templates[host]
                )
                texts.append("\n".join(block.text for block in blocks))
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
            )
