"""Tests for the named corpus queries against their reference SQL, and end-to-end pipeline tests."""

import hashlib
import re
import struct
import zlib

import duckdb
import pytest
from pyspark.serializers import CloudPickleSerializer
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from clickspark.llm import queries
from clickspark.llm.pretokens import read_tokenizer_file
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    simhash,
    label_connected_components,
)
from tests.support import assert_same_rows, rows

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "name", ["line_dedup", "substring_dedup", "exact_top_k", "exact_dedup"]
)
def test_query_matches_reference_sql(spark, sample, name):
    result = getattr(queries, name)(spark, sample)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_line_dedup_runs_no_python_on_executors(spark, sample, monkeypatch):
    monkeypatch.setattr(
        CloudPickleSerializer, "dumps", lambda *_: pytest.fail("a task runs Python")
    )
    assert (
        sum(row.n_removed_lines for row in queries.line_dedup(spark, sample).collect())
        > 0
    )


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(rows(queries.read_corpus_table(spark, sample), "doc_id", "text"))


def test_sentencepiece_round_trip_digests_match_reference(spark, sample, texts):
    reference = SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.PIECE_MODEL)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference.encode(text)
        parts = ",".join(map(str, ids)), reference.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
            )
        )
    result = queries.sentencepiece_round_trip(spark, sample)
    assert (
        rows(result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


def test_simhash_hex_fingerprints_and_components_match_reference(spark, sample, texts):
    doc_ids = list(texts)
    fingerprints = list(map(simhash, texts.values()))
    labels = label_connected_components(
        len(doc_ids), find_pairs_within_distance(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{bits % 2**64:016x}", doc_ids[label])
        for doc_id, bits, label in zip(doc_ids, fingerprints, labels)
    ]
    assert (
        rows(
            queries.simhash_near_dedup(spark, sample),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_token_counts_and_over_limit_flag_match_reference(spark, sample, texts):
    encodings = Tokenizer.from_buffer(
        read_tokenizer_file(queries.COUNTING_TOKENIZER)
    ).encode_batch(list(texts.values()))
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in zip(texts, encodings)
    ]
    assert (
        rows(
            queries.token_counts(spark, sample),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_packed_chunk_checksums_match_reference(spark, sample, texts):
    reference = Tokenizer.from_buffer(read_tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = [*reference.encode(text, add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                    len(ids),
                )
            )
    chunks = queries.sequence_packing(spark, sample).collect()
    assert (
        sorted((c.doc_id, c.start, c.length, c.ids_crc32, c.doc_tokens) for c in chunks)
        == expected
    )
    assert sum(chunk.length for chunk in chunks) >= 0.98 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_language_id_covers_all_documents_and_pages(spark, sample, texts):
    pages = rows(queries.read_corpus_table(spark, sample, "pages"), "page_id")
    expected = [
        *((None, page_id) for (page_id,) in pages),
        *((doc_id, None) for doc_id in texts),
    ]
    assert rows(queries.language_id(spark, sample), "doc_id", "page_id") == expected


def test_pseudonymizes_pii_and_leaves_other_texts_unchanged(spark, sample, texts):
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+")
    result = queries.pii_pseudonyms(spark, sample).collect()
    assert sorted(row.doc_id for row in result) == list(texts)
    for row in result:
        assert (row.text != texts[row.doc_id]) == (row.n_replaced > 0)
        assert not set(pii_pattern.findall(row.text)) & set(
            pii_pattern.findall(texts[row.doc_id])
        )
    assert {"card", "email", "ipv4", "phone"} <= {
        kind for row in result for kind in row.kinds.split(",")
    }
