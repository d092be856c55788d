"""Fuzzy-match manually entered names to their spelling in the crawled tables, so that models recognise the people.

Two names that differ by one insertion, deletion, substitution or transposition match after deleting at most one
character from each (Mor and Fraenkel, CACM 1982). Names are joined on these deletion variants instead of compared
pairwise, and known names are deduplicated to one per variant and like-count level before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from reelyard.functions.ascii import simplify_latin
from reelyard.operators.frames import materialize, alias_columns, union_all
from reelyard.operators.skew import shuffled_join
from reelyard.people.identity import (
    MAX_DRIFT,
    NO_LEVEL,
    normalize_credits,
    extract_crawled_credits,
    extract_flat_credits,
)

# Match penalty for each type of difference.
EDIT_COSTS = {"order": 1, "initial": 1, "letter": 2, "likes": 3}
# Longer values get no deletion variants and must match exactly, as the variants' total size is quadratic in length.
MAX_NAME_LENGTH = 80


def correct_names(
    manual_lines: DataFrame, lines: DataFrame, records: DataFrame
) -> DataFrame:
    """Return (line_no, role, name, known_name, differences) for each named director and actor in `manual_lines`.

    `known_name` is the closest name in the flat lines and crawl records, with ties going to the most credited, or
    null if none is close. `differences` lists the EDIT_COSTS keys that apply. Case, accents and spacing are ignored.
    """
    manual_credits = normalize_credits(extract_flat_credits(manual_lines))
    manual_names = _with_words(manual_credits.select("name", "level").distinct())
    rotated_words = concat(F.slice("words", 2, size("words")), F.slice("words", 1, 1))
    variants = materialize(
        _generate_name_variants(manual_names, "order", rotated_words)
    )
    probes = variants.withColumn("wanted", explode(array("level", lit(NO_LEVEL))))

    known_credits = normalize_credits(
        union_all(extract_flat_credits(lines), extract_crawled_credits(records))
    )
    candidates = shuffled_join(
        probes, _find_name_candidates(known_credits, variants), ["form", "wanted"]
    )
    edit_flags = {
        "order": col("order"),
        "initial": col("offer.initial"),
        "letter": col("shortened") | col("offer.shortened"),
        "likes": col("wanted") != col("level"),
    }
    match_columns = alias_columns(
        cost=sum(
            edit_flags[edit_type].cast("int") * cost
            for edit_type, cost in EDIT_COSTS.items()
        ),
        obscurity=col("offer.obscurity"),
        known_name=col("offer.name"),
        differences=concat_ws(
            ",", *(when(edit_flags[edit_type], edit_type) for edit_type in EDIT_COSTS)
        ),
    )
    best_matches = candidates.groupBy("name", "level").agg(
        F.min(struct(*match_columns)).alias("best")
    )
    corrected = shuffled_join(manual_credits, best_matches, ["name", "level"], "left")
    return corrected.select(
        "line_no", "role", "name", "best.known_name", "best.differences"
    )


def _find_name_candidates(credits: DataFrame, query_variants: DataFrame) -> DataFrame:
    """Return (form, wanted, offer): the best known name per query variant, near each level and overall (NO_LEVEL)."""
    known_names = _with_words(
        credits.groupBy("name", "level").agg((-count("*")).alias("obscurity"))
    )
    abbreviated = transform(
        "words",
        lambda word, index: when(index == 0, left(word, lit(1))).otherwise(word),
    )
    drift = when(col("level") == NO_LEVEL, 0).otherwise(MAX_DRIFT)
    levels = array_union(
        sequence(col("level") - drift, col("level") + drift), array(lit(NO_LEVEL))
    )
    query_keys = query_variants.select("form").distinct().hint("merge")
    candidates = _generate_name_variants(known_names, "initial", abbreviated).join(
        query_keys, "form", "left_semi"
    )
    candidates = candidates.withColumn("wanted", explode(levels))
    best_candidate = F.min(struct("shortened", "initial", "obscurity", "name")).alias(
        "offer"
    )
    return candidates.groupBy("form", "wanted").agg(best_candidate)


def _with_words(names: DataFrame) -> DataFrame:
    normalized = lower(simplify_latin(col("name")))
    return materialize(
        names.withColumn(
            "words", regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        )
    )


def _generate_name_variants(
    names: DataFrame, edit_type: str, edited_words: Column
) -> DataFrame:
    """Hash each name with and without the edit, plus every single-character deletion of both (flagged `shortened`)."""
    variants = names.withColumn(edit_type, explode(lit([False, True])))
    variants = variants.withColumn(
        "text",
        array_join(when(col(edit_type), edited_words).otherwise(col("words")), " "),
    )
    num_deletions = when(length("text") <= MAX_NAME_LENGTH, length("text")).otherwise(0)
    deletions = variants.withColumn(
        "cut", explode(sequence(lit(0), num_deletions))
    ).withColumn("shortened", col("cut") > 0)
    variant_text = when(col("shortened"), overlay("text", lit(""), "cut", 1)).otherwise(
        col("text")
    )
    return deletions.withColumn("form", xxhash64(variant_text)).drop(
        "words", "text", "cut"
    )
