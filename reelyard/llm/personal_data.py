"""PII redaction by information-theoretic sanitisation (Sánchez and Batet, JASIST 2016).

The protected entities are the e-mail addresses, IP addresses, card and phone numbers in the corpus. Masking them is
not enough when surrounding terms, such as a name, allow re-identification. A term's disclosure risk for an entity is
their pointwise mutual information, normalised by the entity's information content:

    log(P(entity | term) / P(entity)) / log(1 / P(entity))

It is 1 for a term that only occurs with the entity, and 0 for one that is independent of it. All counts are document
frequencies over the full text of the whole corpus, including duplicates. When a high-risk term co-occurs with its
entity, it is generalised to its initial or removed throughout that document. Documents without an entity are never
changed. Letters inside an identifier are not treated as terms.

Edge cases: a null text has no spans and stays null; rows with a null or duplicate doc_id are each evaluated on their
own text; overlapping spans are all reported but replaced as one; empty input gives empty output. Extra columns pass
through `sanitise` unchanged.
"""

import heapq
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    log,
    struct,
    when,
    xxhash64,
)

from reelyard.llm.batches import split_batches
from reelyard.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalise_identifier,
    find_identifiers,
)
from reelyard.llm.tables import attach, join_to_texts, row_key
from reelyard.operators.frames import (
    prepare_for_python_tasks,
    materialize,
    materialize_as_table,
    alias_columns,
)
from reelyard.operators.skew import fits_broadcast, estimate_total_bytes, salted_join

GENERALISED, REMOVED = "generalised", "removed"

_TERM = re.compile(r"[^\W\d_]{2,}")
# A task flushes its partial counts once it holds more than this many distinct terms.
_TERMS_PER_TASK = 300_000
_FINDINGS_SCHEMA = "struct<spans: array<struct<kind: string, start: long, end: long>>, sanitised: string>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure risk thresholds at which a term is generalised or removed.

    A term and an entity co-occur if a document contains both. Fewer than `min_evidence` such documents are treated as
    coincidence; for this check only, exact and near duplicates count as one document.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.98
    min_evidence: int = 3


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return one row per document: doc_id, spans (kind, start, end; ordered by start) and the sanitised text."""
    redacted = _detect_and_redact(docs.select("doc_id", "text"), policy)
    return redacted.select("document.doc_id", "findings.spans", "text")


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace each identifier in `docs` with a tag such as [EMAIL], and generalise or remove high-risk terms."""
    redacted = _detect_and_redact(docs, policy)
    return redacted.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def disclosure_risks(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return (entity, term, disclosure) for all pairs that meet `min_evidence`. Entities appear only as hashes."""
    contexts, entity_groups = _entity_contexts(docs, policy)
    return salted_join(
        _compute_disclosure_risks(docs, contexts, policy), entity_groups, ["circle"]
    ).select("entity", "term", "disclosure")


def _detect_and_redact(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    contexts, _ = _entity_contexts(docs, policy)
    risky_pairs = materialize(
        _compute_disclosure_risks(docs, contexts, policy).filter(
            col("disclosure") >= policy.generalise_from
        )
    )
    term_risks = attach(_pairs(contexts), risky_pairs, ["circle", "term"])
    max_risks = term_risks.groupBy("row_key", "term").agg(
        F.max("disclosure").alias("disclosure")
    )
    action = when(col("disclosure") >= policy.remove_from, REMOVED).otherwise(
        GENERALISED
    )
    actions = max_risks.groupBy("row_key").agg(
        collect_list(array("term", action)).alias("actions")
    )

    @arrow_udf(_FINDINGS_SCHEMA)
    def redact_batch(texts: pa.Array, term_actions: pa.Array) -> pa.Array:
        results = [
            _redact_text(text.as_py() or "", dict(pairs.as_py() or ()))
            for text, pairs in zip(texts, term_actions)
        ]
        return pa.array(
            results,
            pa.struct({"spans": pa.list_(_SPAN_TYPE), "sanitised": pa.string()}),
        )

    df = prepare_for_python_tasks(docs).select(row_key(), struct("*").alias("document"))
    text = col("document.text")
    df = join_to_texts(df, materialize(actions), "left")
    df = df.select(
        "document",
        redact_batch(when(text.rlike(PREFILTER_PATTERN), text), "actions").alias(
            "findings"
        ),
    )
    return df.withColumn("text", coalesce("findings.sanitised", text))


def _entity_contexts(
    docs: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return (row_key, family, terms, circles) per document with a frequent entity, and the (entity, circle) mapping.

    `family` is a near-duplicate signature; entities with too few distinct signatures cannot meet `min_evidence`.
    Entities in exactly the same documents have the same disclosure risks, so they share one group ID, `circle`.
    This avoids pairing every term in a directory listing with every address in it.
    """
    fields = {
        "family": pa.int64(),
        "entities": pa.list_(pa.binary()),
        "terms": pa.list_(pa.string()),
    }

    @arrow_udf(
        "array<struct<family: long, entities: array<binary>, terms: array<string>>>"
    )
    def extract_contexts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_context(text.as_py()) for text in texts],
            pa.list_(pa.struct(fields)),
        )

    candidates = prepare_for_python_tasks(
        docs.select("doc_id", "text").filter(col("text").rlike(PREFILTER_PATTERN))
    )
    contexts = materialize_as_table(
        candidates.select(row_key(), inline(extract_contexts("text")))
    )
    mentions = contexts.select("row_key", "family", explode("entities").alias("entity"))
    group_id = xxhash64(F.sum(xxhash64("row_key").cast("decimal(20, 0)")))
    entity_stats = mentions.groupBy("entity").agg(
        *alias_columns(
            circle=group_id, with_entity=count("*"), evidence=count_distinct("family")
        )
    )
    frequent_entities = materialize(
        entity_stats.filter(col("evidence") >= policy.min_evidence).drop("evidence")
    )
    groups_agg = collect_set(struct("circle", "with_entity")).alias("circles")
    groups_by_doc = materialize(
        attach(mentions, frequent_entities, ["entity"])
        .groupBy("row_key")
        .agg(groups_agg)
    )
    return join_to_texts(
        contexts.drop("entities"), groups_by_doc
    ), frequent_entities.select("entity", "circle")


def _pairs(contexts: DataFrame) -> DataFrame:
    """Explode contexts into one row per document, entity group and term."""
    doc_groups = contexts.select("row_key", "family", "terms", inline("circles"))
    return doc_groups.withColumn("term", explode("terms")).drop("terms")


def _compute_disclosure_risks(
    docs: DataFrame, contexts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    count_aggs = alias_columns(with_both=count("*"), evidence=count_distinct("family"))
    pairs = _pairs(contexts).groupBy("circle", "with_entity", "term").agg(*count_aggs)
    pairs = materialize(
        pairs.filter(col("evidence") >= policy.min_evidence).drop("evidence")
    )
    pairs = attach(
        pairs,
        materialize(_document_frequencies(docs, pairs.select("term").distinct())),
        ["term"],
    )

    # Add one to the document count so an entity present in every document still has positive information content.
    information_content = log((docs.count() + 1) / col("with_entity"))
    mutual_information = information_content + log(col("with_both") / col("with_term"))
    return pairs.select(
        "circle", "term", (mutual_information / information_content).alias("disclosure")
    )


def _document_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return document frequencies as (term, with_term). Counts all terms if `terms` is too large to broadcast."""
    can_broadcast = fits_broadcast(estimate_total_bytes(terms, "term"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        frozenset(terms.toArrow()["term"].to_pylist()) if can_broadcast else None
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_distinct_terms = (
            set if vocabulary.value is None else vocabulary.value.intersection
        )
        counts = Counter()
        for batch in split_batches(batches):
            if len(counts) > _TERMS_PER_TASK:
                yield pa.record_batch(
                    {"term": list(counts), "documents": list(counts.values())}
                )
                counts.clear()
            for text in batch["text"].drop_null().to_pylist():
                counts.update(get_distinct_terms(_extract_terms(text)))
        if counts:
            yield pa.record_batch(
                {"term": list(counts), "documents": list(counts.values())}
            )

    partial_counts = prepare_for_python_tasks(docs.select("text")).mapInArrow(
        count_terms, "term string, documents long"
    )
    return partial_counts.groupBy("term").agg(
        *alias_columns(with_term=F.sum("documents"))
    )


def _terms_outside(text: str, identifiers: list[Span]) -> list[re.Match]:
    terms, cursor = [], 0
    for span in identifiers:
        terms += _TERM.finditer(text, cursor, span.start)
        cursor = max(cursor, span.end)
    return terms + list(_TERM.finditer(text, cursor))


def _extract_terms(text: str) -> Iterator[str]:
    """Return the case-folded terms of a text, in order. E-mail addresses are the only identifiers with letters."""
    if "@" not in text:
        return map(str.casefold, _TERM.findall(text))
    return (
        match[0].casefold() for match in _terms_outside(text, find_identifiers(text))
    )


def _extract_context(text: str) -> list[tuple[int, list[bytes], list[str]]]:
    """Return a text's signature, entity hashes and distinct terms, or an empty list if it has no entities.

    The signature combines the three smallest term trigram hashes, which near duplicates usually share.
    """
    entities = {
        xxhash.xxh3_128_digest(normalise_identifier(text, span).encode())
        for span in find_identifiers(text)
    }
    if not entities:
        return []
    terms = list(_extract_terms(text))
    trigrams = {
        " ".join(terms[i : i + 3]).encode() for i in range(max(len(terms) - 2, 1))
    }
    signature = b"".join(heapq.nsmallest(3, map(xxhash.xxh3_64_digest, trigrams)))
    return [
        (xxhash.xxh3_64_intdigest(signature) >> 1, sorted(entities), sorted(set(terms)))
    ]


def _redact_text(
    text: str, actions: Mapping[str, str]
) -> tuple[list[Span], str | None]:
    """Return all spans and the redacted text, or ([], None) if the text has no identifiers."""
    spans = find_identifiers(text)
    if not spans:
        return [], None
    if actions:
        terms = (
            (actions.get(match[0].casefold()), match)
            for match in _terms_outside(text, spans)
        )
        spans = sorted(
            spans + [Span(kind, *match.span()) for kind, match in terms if kind],
            key=lambda s: s.start,
        )

    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [
                text[cursor:start],
                f"{text[start]}." if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return spans, "".join(parts) + text[cursor:]
