import hashlib
import itertools
import os
import random
from base64 import b64decode
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from reelyard.llm import bpe
from reelyard.llm.queries import RANK_FILE, default_tokenizer, token_digests
from reelyard.llm.word_split import WordSplitter
from reelyard.operators.frames import literal_table
from tests.helpers import read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_locally(tokenizer, texts):
    return [
        ids
        for _, batch in tokenizer.encode(pa.array(texts))
        for ids in batch.to_pylist()
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return default_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return make_reference_encoder(
        {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_sample_encoding_matches_tiktoken_and_round_trips(
    spark, sample_inputs, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x.encode()).hexdigest()
                for x in (",".join(map(str, ids)), text)
            ),
        )

    expected = sorted(
        build_expected_row(row["doc_id"], row["text"])
        for row in read_input_rows(sample_inputs, "documents")
    )
    assert sorted(token_digests(spark, sample_inputs).collect()) == expected


def test_special_character_encoding_matches_tiktoken(tokenizer, expected_ids):
    whitespace = "  \n\t\r\x0b\x1c\x85\xa0\u2003\u200b\ufeff"
    fragments = [
        *whitespace,
        *"'.!-_=0٣½aAéß\u0301中😀\x00",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    runs = [fragment * repeats for fragment in fragments for repeats in (1, 1, 1, 2, 9)]
    rng = random.Random(1)
    texts = ["".join(rng.choices(runs, k=12)) for _ in range(5_000)]
    assert encode_locally(tokenizer, texts) == list(map(expected_ids, texts))


def test_character_class_splitter_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("' \nsle²!", repeat=length)
    ]
    texts = pa.array([None, *texts, "we're I've I'm he'd can't", "they'l", "l", "it'"])
    assert WordSplitter()(texts) == WordSplitter(f"(?:{bpe.SPLIT_PATTERN})")(texts)


@pytest.mark.parametrize("limit", [0, 3_000, bpe.LEXICON_BYTES])
def test_word_cache_size_does_not_affect_token_ids(
    tokenizer, expected_ids, monkeypatch, limit
):
    monkeypatch.setattr(bpe, "LEXICON_BYTES", limit)
    cache = bpe.WordCache()
    for seed in [1, 2, 1, 1, 3, 4, 5, 2]:
        texts = [generate_text(seed, 200), "", generate_text(0)]
        [(_, ids)] = tokenizer.encode(pa.array(texts), cache)
        assert ids.to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_tiktoken_with_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(values)
        for length in range(2, 6)
        for values in itertools.product(b"ab", repeat=length)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(1_000)]
    assert encode_locally(bpe.Tokenizer(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, expected_ids):
    encoded_df = bpe.encode(make_edge_case_documents(spark), tokenizer)
    docs = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert Counter((doc_id, *ids) for doc_id, ids in encoded_df.collect()) == Counter(
        (doc_id, *expected_ids(text)) for doc_id, text in docs
    )
    assert Counter(
        (doc_id, data.decode())
        for doc_id, data in bpe.decode(encoded_df, tokenizer).collect()
    ) == Counter(docs)


def test_decode_skips_unknown_and_null_ids(spark, tokenizer, expected_ids):
    df = literal_table(
        spark,
        [(1, None), (2, [-1, *expected_ids("a"), None, 10**6])],
        "doc_id long, ids array<int>",
    )
    assert sorted(bpe.decode(df, tokenizer).collect()) == [(1, b""), (2, b"a")]


@pytest.mark.parametrize("texts", [[], [None]])
def test_encode_handles_empty_input_and_null_text(spark, tokenizer, texts):
    assert bpe.encode(
        make_documents(spark, texts), tokenizer, decoded=True
    ).collect() == [(0, [], b"")] * len(texts)
