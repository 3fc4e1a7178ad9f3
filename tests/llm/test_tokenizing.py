"""Tests for token counts and SentencePiece IDs against the reference tokenizers run on unsplit texts."""

import json
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickspark.llm.batches import GenerationalCache
from clickspark.llm.piece_codec import (
    EncodingMismatchError,
    PieceEncoder,
    decode_ids,
    encode_texts,
)
from clickspark.llm.pretokens import Pretokenizer, read_tokenizer_file
from clickspark.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, PIECE_MODEL
from clickspark.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    find_frequent_pretokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_zipf_words,
)
from tests.support import create_df, get_physical_plan, rows

FRAGMENTS = [
    *" \n\t\r.,'!<|1sAéİΣ\u0301\u00a0\u2003\x1c▁",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS)
        | st.text(st.characters(max_codepoint=0x600), max_size=5)
        | st.text(max_size=3)
    ).map("".join),
    max_size=5,
)


@cache
def tokenizers(name):
    return Pretokenizer(read_tokenizer_file(name)), Tokenizer.from_buffer(
        read_tokenizer_file(name)
    )


@cache
def piece_models():
    return PieceEncoder(read_tokenizer_file(PIECE_MODEL)), SentencePieceProcessor(
        model_proto=read_tokenizer_file(PIECE_MODEL)
    )


def encode_by_pretokens(pretokenizer, texts):
    pretokens, offsets = pretokenizer.cut(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    ids = pretokenizer.encode(pretokens.to_pylist())
    return [
        np.frombuffer(b"".join(ids[start:end]), "<u4").tolist()
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_pretoken_encoding_matches_full_text_encoding(name, texts):
    pretokenizer, reference = tokenizers(name)
    assert pretokenizer.cuts_texts
    assert encode_by_pretokens(pretokenizer, texts) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_bpe_merges_match_reference_across_alphabets(name):
    rng, (pretokenizer, reference) = random.Random(7), tokenizers(name)
    alphabets = [
        "a",
        "ab",
        "etaoinshrdlu",
        [letter for letter in map(chr, range(0x560)) if letter.isalpha()],
    ]
    text = " ".join(
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 36)))
        for _ in range(20_000)
    )
    assert encode_by_pretokens(pretokenizer, [text]) == [
        reference.encode(text, add_special_tokens=False).ids
    ]


def test_falls_back_to_full_text_when_splitting_is_unsafe():
    config = json.loads(read_tokenizer_file(COUNTING_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    pretokenizer = Pretokenizer(json.dumps(config).encode())
    reference = Tokenizer.from_str(json.dumps(config))
    assert not pretokenizer.cuts_texts
    assert encode_by_pretokens(pretokenizer, EDGE_CASE_TEXTS[1:]) == [
        reference.encode(text).ids for text in EDGE_CASE_TEXTS[1:]
    ]


def test_token_count_table_matches_exact_keys_only():
    entries = [
        b"a",
        b"a\0",
        b"12345678",
        b"123456789",
        b"123456789012345",
        *(b"%d" % n for n in range(1000)),
    ]
    table = TokenCountTable.build(entries, [len(entry) for entry in entries])
    missing_keys = [b"", b"a\0\0", b"1234567890123456", b"123456789012346", b"1000"]
    assert table.look_up(pa.array(entries + missing_keys)).tolist() == [
        *map(len, entries),
        0,
        0,
        0,
        0,
        0,
    ]


def test_cache_evicts_rare_keys_and_retains_frequent_keys():
    compute_counts = Counter()
    length_cache = GenerationalCache(
        lambda keys: compute_counts.update(keys) or list(map(len, keys)), generation=10
    )
    for rare_key in [*range(100), 0]:
        keys = [b"frequent", b"%d" % rare_key, b"frequent"]
        assert length_cache.apply(pa.array(keys), pa.int64()).to_pylist() == list(
            map(len, keys)
        )
    assert (compute_counts[b"frequent"], compute_counts[b"0"]) == (1, 2)


def test_finds_frequent_pretokens_in_any_partition(spark):
    texts = [f"a{i} b{i}" for i in range(300)] + [" late" * 200]
    pretokens = find_frequent_pretokens(
        documents(spark, texts).repartition(11),
        read_tokenizer_file(COUNTING_TOKENIZER),
        7,
    )
    assert b" late" in pretokens and len(pretokens) <= 7


@pytest.mark.parametrize("table_entries", [0, 50, 65_535])
def test_token_counts_are_independent_of_lookup_table_size(spark, table_entries):
    rng, (_, reference) = random.Random(8), tokenizers(COUNTING_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_zipf_words(rng, 200)) for _ in range(20)),
    ] * 2
    counts_df = count_tokens(
        documents(spark, texts, [None] * len(texts)), COUNTING_TOKENIZER, table_entries
    )
    actual = counts_df.collect()
    assert Counter(row.text for row in actual) == Counter(texts)
    for row in actual:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            len(reference.encode(row.text or "")),
        )
    assert_conflicting_columns_preserved(actual)
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_piece_encoder_matches_sentencepiece(texts):
    encoder, reference = piece_models()
    assert encoder.encode(texts).to_pylist() == [
        reference.encode(text) for text in texts
    ]


def test_check_raises_on_encoding_mismatch():
    encoder, _ = piece_models()
    with pytest.raises(EncodingMismatchError):
        encoder.check(["one"], encoder.encode(["two"]))


def test_sentencepiece_round_trip(spark):
    _, reference = piece_models()
    encoded_df = encode_texts(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        PIECE_MODEL,
        decode=True,
    )
    actual = encoded_df.collect()
    assert Counter(row.text for row in actual) == Counter(EDGE_CASE_TEXTS * 2)
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            reference.encode(row.text or ""),
            (row.text or "").replace("▁", " "),
        )
    assert_conflicting_columns_preserved(actual)
    assert get_physical_plan(encoded_df).count("encode_pieces") == 1

    ids_df = create_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([None, *reference.encode("two words")],)],
    )
    assert rows(decode_ids(ids_df, PIECE_MODEL), "decoded") == [
        ("",),
        ("",),
        ("two words",),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        rows(count_tokens(empty_df, COUNTING_TOKENIZER))
        == rows(encode_texts(empty_df, PIECE_MODEL))
        == []
    )
