"""Test Karmarkar-Karp partitioning against the textbook algorithm, and sequence packing against the tokenizer."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickspark.llm.packing import (
    assemble_sequences,
    karmarkar_karp_partition,
    pack_bins,
    pack_documents,
)
from clickspark.llm.pretokens import read_tokenizer_file
from clickspark.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_zipf_words
from tests.support import rows


def unpack_token_ids(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


def test_sparse_karmarkar_karp_matches_reference_bin_loads():
    rng = random.Random(9)
    for num_bins in (1, 2, 3, 7, 20, 60):
        lengths = rng.sample(range(1, 10**9), 50)
        partitions = [[0] * (num_bins - 1) + [length] for length in lengths]
        while len(partitions) > 1:
            partitions.sort(key=lambda loads: loads[-1] - loads[0])
            partitions.append(
                sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
            )
        assert sorted(
            load for load, _ in karmarkar_karp_partition(lengths, num_bins)
        ) == [load for load in partitions[0] if load]


def test_bin_count_increases_on_overflow():
    assert sorted(pack_bins([6, 6, 6], 10)) == [[0], [1], [2]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=200))
def test_assigns_each_item_to_one_bin_within_capacity(lengths):
    bins = pack_bins(lengths, 50)
    assert sorted(index for bin_items in bins for index in bin_items) == list(
        range(len(lengths))
    )
    assert all(
        0 < sum(lengths[index] for index in bin_items) <= 50 for bin_items in bins
    )


def test_chunks_cover_documents_and_fill_sequences(spark):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(PACKING_TOKENIZER))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(
            " ".join(generate_zipf_words(rng, int(90 ** rng.random())))
            for _ in range(1500)
        ),
    ]
    docs = documents(spark, texts)
    packed = pack_documents(docs, PACKING_TOKENIZER, 1, 256, bytes_per_pool=200_000)
    chunks = packed.collect()

    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(unpack_token_ids(chunk.tokens)),
        )
        tokens_by_doc[chunk.doc_id] += unpack_token_ids(chunk.tokens)
    expected = (
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    )
    assert tokens_by_doc == dict(enumerate(expected))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, chunk.doc_tokens) == (
            len(sequences[chunk.sequence_id]),
            len(tokens_by_doc[chunk.doc_id]),
        )
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.tokens)
    assert max(map(len, sequences.values())) <= 256
    assert sum(map(len, sequences.values())) >= 0.99 * 256 * len(sequences)

    padded = {
        row.sequence_id: unpack_token_ids(row.tokens)
        for row in assemble_sequences(packed, 256, 7).collect()
    }
    assert padded == {
        sequence_id: token_ids + [7] * (256 - len(token_ids))
        for sequence_id, token_ids in sequences.items()
    }
    packed_after_repartition = pack_documents(
        docs.repartition(5), PACKING_TOKENIZER, 1, 256, bytes_per_pool=200_000
    )
    assert sorted(packed_after_repartition.collect()) == sorted(chunks)


def test_packs_null_ids_and_duplicate_rows(spark):
    packed = pack_documents(
        documents(spark, ["a", "a", None], [7, 7, None]), PACKING_TOKENIZER, 1
    )
    assert rows(packed, "doc_id", "length") == [(None, 1), (7, 2), (7, 2)]


def test_handles_empty_input(spark):
    assert rows(pack_documents(documents(spark, []), PACKING_TOKENIZER, 1)) == []
