import hashlib

import pytest

import corpus_pipeline
from reelyard.llm.queries import default_tokenizer
from reelyard.operators.frames import literal_table
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def write_labels(spark, input_dir, rows):
    literal_table(spark, rows, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = [generate_text(n, 200) for n in range(40)]
    # The email address is synthetic.
    pii_text, redacted_text = (
        f"{generate_text(40, 200)} {suffix}"
        for suffix in ("someone@example.org", "[EMAIL]")
    )
    duplicate_texts = [clean_texts[0], clean_texts[1] + " and more"]
    low_quality_texts = [
        generate_text(100 + n, 200).upper().replace(" ", "!! ") for n in range(10)
    ]
    rows = [
        (n, text, "en", "web", len(text))
        for n, text in enumerate(
            [*clean_texts, pii_text, *duplicate_texts, *low_quality_texts]
        )
    ]
    make_documents(spark, [*rows, (99, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_labels(spark, tmp_path, [(n, int(n < 43)) for n in range(0, len(rows), 2)])

    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    decoded_texts = (
        default_tokenizer().decode(result["ids"].combine_chunks()).to_pylist()
    )
    assert dict(
        zip(result["doc_id"].to_pylist(), map(bytes.decode, decoded_texts))
    ) == dict(enumerate([*clean_texts, redacted_text]))
    assert result["decoded_sha256"].to_pylist() == [
        hashlib.sha256(text).hexdigest() for text in decoded_texts
    ]
    assert abs(len(decoded_texts) - 1.5 * 41) < 1


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    write_labels(spark, tmp_path, [])
    assert stage(spark, make_documents(spark, []), str(tmp_path)).collect() == []
    result_df = stage(spark, make_edge_case_documents(spark), str(tmp_path))
    rows = result_df.collect()
    if name == "personal_data":
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
    if name == "tokens":
        assert sorted(row.n_tokens for row in rows)[:3] == [0, 0, 1]
    else:
        assert_preserves_extra_columns(result_df, rows)
