"""Training corpus pipeline: quality filtering, near-deduplication, PII removal, source mixing and tokenisation.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared directory,
so losing an executor only requires recomputing part of one stage.

Edge cases: the first stage drops null and blank texts, but every stage accepts them, along with nulls in other
columns, duplicate rows and empty input; see each operator's module for the behaviour. Extra columns are passed
through until the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelyard.llm import bpe
from reelyard.llm.mixing import mix_sources
from reelyard.llm.near_duplicates import drop_near_duplicates
from reelyard.llm.personal_data import sanitise
from reelyard.llm.quality import filter_by_importance
from reelyard.llm.queries import default_tokenizer, token_summary
from reelyard.llm.set_links import SimilarityRule
from reelyard.llm.tables import read_table
from reelyard.operators.frames import materialize_as_table


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality in the `labels` table."""
    return filter_by_importance(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityRule(words=5, percent=80))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and terms that reveal them, then recompute `n_chars` (null if the text is null)."""
    return sanitise(docs).withColumn(
        "n_chars", length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their doc_id."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded bytes."""
    return bpe.encode(docs, default_tokenizer(), decoded=True).select(
        "doc_id", *token_summary(), "ids"
    )


STAGES = [
    ("quality", select_by_quality),
    ("near_dedup", deduplicate),
    ("personal_data", remove_personal_data),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
