import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorframe.llm.packing import (
    best_fit_decreasing,
    fix_dominant_sets,
    assemble_sequences,
    pack_items,
)
from sensorframe.llm.pieces import tokenize_into_pieces
from sensorframe.llm.queries import resolve_tokenizer_path
from tests.helpers import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted_tuples,
)


@cache
def brute_force_min_sequences(
    sizes: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences by trying every placement of every item."""
    if not sizes:
        return len(rooms)
    options = [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        brute_force_min_sequences(sizes[1:], capacity, tuple(sorted(option)))
        for option in options
        if min(option) >= 0
    )


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in loads if load + size <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + size)
    return sorted(loads)


def assert_contiguous(placements: list[tuple], capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=9) | st.lists(st.integers(7, 17), max_size=10)
)
def test_fix_dominant_sets_preserves_optimal_sequence_count(sizes):
    fixed_patterns, remainder = fix_dominant_sets(Counter(sizes), 30)
    fixed_counts = Counter(
        size
        for items, count in fixed_patterns
        for size in list(items.elements()) * count
    )
    assert fixed_counts + remainder == Counter(sizes)
    assert all(sum(items.elements()) <= 30 for items, _ in fixed_patterns)
    n_remaining_sequences = brute_force_min_sequences(
        tuple(sorted(remainder.elements(), reverse=True)), 30
    )
    assert sum(
        count for _, count in fixed_patterns
    ) + n_remaining_sequences == brute_force_min_sequences(
        tuple(sorted(sizes, reverse=True)), 30
    )


def test_fix_dominant_sets_finds_singletons_pairs_and_triples():
    fixed_patterns, remainder = fix_dominant_sets(
        {99: 2, 70: 3, 30: 3, 45: 1, 28: 1, 26: 1}, 100
    )
    actual = [(sorted(items.elements()), count) for items, count in fixed_patterns]
    assert actual == [([99], 2), ([30, 70], 3), ([26, 28, 45], 1)]
    assert not remainder


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=120))
def test_histogram_best_fit_matches_per_item_reference(sizes):
    loads = [
        sum(items.elements())
        for items, count in best_fit_decreasing(Counter(sizes), 50)
        for _ in range(count)
    ]
    assert sorted(loads) == reference_best_fit(sizes, 50)


def test_packing_plan_stays_small_for_billions_of_items():
    rng = random.Random(1)
    size_counts = {
        size: int(rng.uniform(0.5, 1) * 1e10 / (50 + size)) for size in range(1, 2049)
    }
    fixed_patterns, remainder = fix_dominant_sets(size_counts, 2048)
    patterns = fixed_patterns + best_fit_decreasing(remainder, 2048)
    assert len(patterns) < 5 * 2048
    assert (
        sum(count for _, count in patterns)
        < 1.001 * sum(size * n for size, n in size_counts.items()) / 2048
    )


def test_packing_is_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(1, 100), "old") for i in range(600)] + [
        (None, 37, "old")
    ] * 300
    items_df = create_df(spark, rows, "rank long, size int, offset string")
    packed_rows = collect_sorted_tuples(
        pack_items(items_df, "size", 100), "sequence_id", "offset", "size", "rank"
    )
    assert sort_rows((rank, size) for *_, size, rank in packed_rows) == sort_rows(
        row[:2] for row in rows
    )
    assert assert_contiguous([row[:3] for row in packed_rows], 100) <= len(
        reference_best_fit([row[1] for row in rows], 100)
    )
    assert (
        collect_sorted_tuples(
            pack_items(items_df.repartition(5), "size", 100),
            "sequence_id",
            "offset",
            "size",
            "rank",
        )
        == packed_rows
    )


def test_rejects_invalid_item_sizes(spark):
    with pytest.raises(ValueError, match="3 items"):
        pack_items(
            create_df(spark, [(None,), (0,), (11,), (10,)], "length int"), capacity=10
        )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 512)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(ids[start : start + 512]),
                    ids[start : start + 512].tobytes(),
                )
            )
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(vocabulary),
        512,
    )
    assert collect_sorted_tuples(pieces_df, *pieces_df.columns) == sort_rows(expected)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    packed_df = pack_items(
        tokenize_into_pieces(
            create_documents_df(spark, EDGE_CASE_ROWS[:10]),
            resolve_tokenizer_path("word_bpe_49k.json"),
            64,
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert piece.offset in sequence.offsets
