import mmap
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from tokenizers import Tokenizer

from hashmark.llm.packing import (
    Piece,
    assemble_sequences,
    balance_steps,
    pack_documents,
    plan_windows,
)
from hashmark.llm.tokenizing import encode, load_tokenizer, resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_ROWS, prose
from tests.support.frames import collect_sorted_rows

END = 2
TIERS = (16, 32, 128)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request) -> tuple:
    """Load the same tokenizer file with the ``tokenizers`` library and with the packing loader."""
    path = resolve_tokenizer_path(request.param)
    return Tokenizer.from_file(path), load_tokenizer(path)


FRAGMENTS = [*"aΣİé \t\n\x0b\x1c\x85 '.,!12😀\x00", "'s", "'LL", "<|endoftext|>"]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_token_ids_match_reference_encoding_of_full_text(tokenizers, texts):
    reference_tokenizer, packing_tokenizer = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encode(*packing_tokenizer, pa.array(texts))
    ] == expected


@given(st.lists(st.integers(1, 300), max_size=40))
def test_packs_every_token_once_with_at_most_one_partial_window(lengths):
    windows = plan_windows(lengths, TIERS)
    placement_counts = Counter(
        (doc_index, start + offset)
        for window in windows
        for length, doc_index, start in window.pieces
        for offset in range(length)
    )
    assert placement_counts == Counter(
        (i, position) for i, n in enumerate(lengths) for position in range(n)
    )
    assert all(
        window.size in TIERS and 0 <= window.gap < window.size for window in windows
    )
    assert sum(window.gap > 0 for window in windows) <= 1


def test_fills_gaps_in_long_windows_with_whole_documents_from_shorter_tiers():
    windows = plan_windows([100, 28, 30, 2, 16], TIERS)
    assert [(window.size, window.pieces) for window in windows] == [
        (128, [Piece(100, 0, 0), Piece(28, 1, 0)]),
        (32, [Piece(30, 2, 0), Piece(2, 3, 0)]),
        (16, [Piece(16, 4, 0)]),
    ]


def test_each_step_uses_one_tier_and_balances_cost_across_devices():
    rng = random.Random(1)
    windows = plan_windows(
        [int(rng.expovariate(1 / 25)) + 1 for _ in range(4000)], TIERS
    )
    tiers_by_step = defaultdict(set)
    costs_by_step = defaultdict(Counter)
    for step, device, window in balance_steps(windows, 128, devices=4):
        tiers_by_step[step].add(window.size)
        costs_by_step[step][device] += window.attention_cost
    assert all(len(sizes) == 1 for sizes in tiers_by_step.values())
    bottleneck_cost = sum(
        4 * max(device_costs.values()) for device_costs in costs_by_step.values()
    )
    assert (
        sum(device_costs.total() for device_costs in costs_by_step.values())
        > 0.97 * bottleneck_cost
    )


def test_pieces_reconstruct_every_document_regardless_of_partitioning(
    corpus, vocabulary
):
    rows = [(doc_id, prose(doc_id, doc_id % 70)) for doc_id in range(150)]
    options = {"end_id": END, "tiers": TIERS, "shard_bytes": 15_000}
    pieces = collect_sorted_rows(pack_documents(corpus(rows), vocabulary, **options))
    assert pieces == collect_sorted_rows(
        pack_documents(corpus(rows[::-1]).repartition(5), vocabulary, **options)
    )

    tokens_by_doc = defaultdict(list)
    for doc_id, start, *_, token_ids in pieces:
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in rows:
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            END,
        ]


def test_sequences_are_assembled_in_order_and_padded_to_their_tier(corpus, vocabulary):
    pieces_df = pack_documents(
        corpus([(1, "a a"), (2, None)]), vocabulary, end_id=END, tiers=[6]
    )
    [sequence] = assemble_sequences(pieces_df, pad_id=7).collect()
    token_id = Tokenizer.from_file(vocabulary).token_to_id("a</w>")
    assert sequence.piece_lengths == [3, 1]
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [
        token_id,
        token_id,
        END,
        END,
        7,
        7,
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    expected_counts = Counter()
    packed_counts = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    del expected_counts[None]
    sequence_lengths = Counter()
    pieces_df = pack_documents(odd_docs, vocabulary, end_id=END)
    sorted_pieces = collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "doc_id", "length"
    )
    for sequence_id, offset, doc_id, length in sorted_pieces:
        assert offset == sequence_lengths[sequence_id] <= 4096 - length
        sequence_lengths[sequence_id] += length
        packed_counts[doc_id] += length
    assert packed_counts == expected_counts
    assert collect_sorted_rows(pack_documents(no_docs, vocabulary, end_id=END)) == []


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_worker_releases_memory_after_packing_shard(no_docs, vocabulary, monkeypatch):
    monkeypatch.setattr(GroupedData, "applyInArrow", lambda _, func, schema: func)
    pack_shard = pack_documents(no_docs, vocabulary, end_id=END)
    # About 16 MB of synthetic text.
    texts = ["the cat sat on the mat " * 350] * 2000
    shard = pa.record_batch({"doc_id": range(2000), "text": texts, "shard": [0] * 2000})
    assert (
        sum(sum(batch["length"].to_pylist()) for batch in pack_shard(iter([shard])))
        == 2000 * 2101
    )
    rss_before_release = get_rss_bytes()
    pa.default_memory_pool().release_unused()
    assert rss_before_release - get_rss_bytes() < 8 << 20
