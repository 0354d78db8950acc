"""Tests that sequence packing preserves every token, places chunks contiguously and uses few sequences."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import jobs
from ledgerloom.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_sequences,
)
from ledgerloom.llm.packing_plan import ChunkInventory, plan_sequences
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.plan_facts import largest_partition_share

HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)
)


def split_into_chunks(ids: list[int], capacity: int) -> list[tuple]:
    ids = [*ids, 2]
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    spans = ((max(end - capacity, 0), end) for end in ends)
    return [
        (n, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for n, (start, end) in enumerate(spans)
    ]


def count_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def test_job_matches_reference_chunks_and_packs_no_worse_than_best_fit(
    spark, medium_dir, ids_of
):
    packed_df = jobs.pack_documents(spark, medium_dir)
    expected = [
        (doc_id, chunk_index, start, length, zlib.crc32(ids))
        for doc_id, text in read_sample_rows(medium_dir)
        for chunk_index, start, length, ids in split_into_chunks(ids_of(text), 1024)
    ]
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert count_sequences(packed_df, 1024) <= best_fit_decreasing(
        [row[3] for row in expected], 1024
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, vocabulary, ids_of):
    rows = [*make_edge_case_rows(), *((n, " a" * n) for n in (62, 63, 64, 127, 128))]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(make_documents(spark, rows)), vocabulary, 64
    )
    packed_df = pack_sequences(with_conflicting_columns(chunks_df), 64)
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_df, 64)
    actual = [
        (
            chunk.doc_id,
            chunk.piece,
            bytes(sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]),
        )
        for sequence in sequences
        for chunk in sequence.pieces
    ]
    expected = [
        (doc_id, n, ids)
        for doc_id, text in rows
        for n, _, _, ids in split_into_chunks(ids_of(text), 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_rows_with_invalid_length_are_unassigned(spark):
    packed_df = pack_sequences(
        spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int"), 10
    )
    assert collect_sorted(packed_df) == [
        (None, None, None),
        (0, None, None),
        (10, 0, 0),
        (11, None, None),
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        pack_sequences(
            tokenize_and_chunk(make_documents(spark, []), vocabulary)
        ).collect()
        == []
    )


def test_skewed_length_is_spread_across_partitions_even_for_identical_rows(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    chunks_df = spark.range(20_000, numPartitions=100).selectExpr(
        "id", "if(id % 4 = 0, id % 100 + 1, 100) AS length"
    )
    for df in (chunks_df, chunks_df.drop("id")):
        assert (
            largest_partition_share(pack_sequences(df, 100).where("offset >= 0")) < 0.3
        )


def test_plan_beats_best_fit_by_filling_gaps_with_up_to_three_chunks():
    counts = {70: 1000, 30: 1000, 52: 1000, 27: 1000, 21: 1000, 31: 1000, 23: 3000}
    assert sum(pattern.sequences for pattern in plan_sequences(counts, 100)) == 3000
    assert best_fit_decreasing(list(Counter(counts).elements()), 100) > 3000


def test_padding_is_negligible_for_large_corpus():
    rng = random.Random(0)
    counts = Counter(int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(200_000))
    num_sequences = sum(pattern.sequences for pattern in plan_sequences(counts, 1024))
    assert sum(counts.elements()) > 0.9995 * 1024 * num_sequences


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_assigns_every_chunk_exactly_once(counts):
    assigned_counts = Counter()
    for chunk_counts, num_sequences in plan_sequences(counts, 40):
        assert 0 < sum(chunk_counts.elements()) <= 40
        assigned_counts.update(
            {length: count * num_sequences for length, count in chunk_counts.items()}
        )
    assert assigned_counts == counts


@given(HISTOGRAMS)
def test_subset_sum_index_stays_in_sync_with_inventory(counts):
    inventory = ChunkInventory(counts, 40)
    while counts:
        inventory.take(*counts.popitem())
        assert np.array_equal(inventory.ways, ChunkInventory(counts, 40).ways)
