"""Queries that run the corpus operators on a table directory and return a compact row per document, page or result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from reelyard.llm import bpe, vector_search
from reelyard.llm.fingerprints import fingerprint
from reelyard.llm.identifiers import KINDS
from reelyard.llm.language import identify_languages, train_language_model
from reelyard.llm.main_text import extract_main_text
from reelyard.llm.mixing import plan_mix
from reelyard.llm.near_duplicates import find_near_duplicates
from reelyard.llm.personal_data import find_personal_data
from reelyard.llm.quality import select_by_importance
from reelyard.llm.set_links import SimilarityRule
from reelyard.llm.sharding import assign_shards, equal_text_links
from reelyard.llm.tables import read_table
from reelyard.operators.frames import prepare_for_python_tasks, alias_columns

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def source_mix(spark: SparkSession, inputs: str) -> DataFrame:
    """Return the number of words the default data mixture samples from each document, including repeats."""
    plan = plan_mix(read_table(spark, inputs, "documents")).withColumn(
        "taken", col("size") * col("copies")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, inputs: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = read_table(spark, inputs, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, inputs: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_table(spark, inputs, "documents"), SimilarityRule(words=2, percent=80)
    )


def quality_selection(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether resampling selects it."""
    return select_by_importance(
        read_table(spark, inputs, "documents"), read_table(spark, inputs, "labels")
    )


def personal_data_spans(spark: SparkSession, inputs: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all spans including redacted terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, inputs, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_spans(*KINDS)), 256),
            spans=format_spans(col("spans")),
        ),
    )


def balanced_shards(spark: SparkSession, inputs: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts."""
    docs = read_table(spark, inputs, "documents")
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assignments = assign_shards(docs, equal_text_links(docs), shards=16)
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def page_main_texts(spark: SparkSession, inputs: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    texts = extract_main_text(read_table(spark, inputs, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, inputs: str) -> DataFrame:
    """Find the five nearest neighbours, by quantised inner product, of each embedding whose ID is divisible by 50."""
    embeddings = read_table(spark, inputs, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantise("embedding").alias("vector")
    )
    return vector_search.search(
        vector_search.build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def document_fingerprints(spark: SparkSession, inputs: str) -> DataFrame:
    """Compute each document's fingerprint, to be stored and compared against later versions."""
    docs = prepare_for_python_tasks(read_table(spark, inputs, "documents"))
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def token_digests(
    spark: SparkSession, inputs: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, inputs, "documents"),
        default_tokenizer(tokenizer_folder),
        decoded=True,
    )
    return encoded.select("doc_id", *token_summary())


def default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from `folder`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.load_tokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_summary() -> list[Column]:
    return alias_columns(
        n_tokens=size("ids").cast("long"),
        ids_sha256=sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        decoded_sha256=sha2("decoded", 256),
    )
