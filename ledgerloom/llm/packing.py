"""Pack tokenized documents into as few fixed-size training sequences as possible.

Chunks of equal length are interchangeable, so the whole corpus is planned at once from a length
histogram (see `packing_plan`). Each chunk is then assigned a slot by its rank among chunks of that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import (
    to_binary_array,
    split_batches,
    counts_to_offsets,
    concat_ranges,
)
from ledgerloom.llm.corpus import wrap_row_struct, select_id_and_text, unwrap_row_struct
from ledgerloom.llm.packing_plan import PackingPattern, plan_sequences
from ledgerloom.llm.vocabulary import ENCODER_BATCH_BYTES, Encoder
from ledgerloom.operators.lineage import materialize
from ledgerloom.session import get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# Salt buckets per task when ranking each length. This avoids skew, since most rows may be full-length chunks.
BUCKETS_PER_TASK = 8

SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "slot_length",
            "first_rank",
            "end_rank",
            "per_sequence",
            "first_sequence",
            "first_offset",
        ],
        "int64",
    )
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Broadcast,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it into chunks of `capacity` tokens, with the remainder first.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset), `length`, and `ids` as
    little-endian 32-bit integers. A null or empty text produces one chunk containing only `eos_token_id`.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODER_BATCH_BYTES):
            token_ids, offsets = Encoder(vocabulary).encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            ends = token_counts[row_indices] - capacity * (
                chunk_counts[row_indices] - 1 - chunk_indices
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids.view(np.uint8), 4 * counts_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a `sequence_id` and `offset`, packing rows contiguously by `length` into sequences of `capacity`.

    All other columns are passed through, so drop unneeded wide ones first. Existing `sequence_id` and
    `offset` columns are replaced. Duplicate rows are placed separately. Rows of equal length are assigned
    in hash order, which is deterministic for a given input partitioning. Rows whose length is null,
    below 1 or above `capacity` get nulls. An empty input produces an empty result.
    """
    spark = chunks.sparkSession
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
    )
    hashed_chunks = wrap_row_struct(
        chunks, length=length, ticket=xxhash64(struct("*").cast("string"))
    )
    salt = pmod(
        xxhash64("ticket", spark_partition_id()),
        BUCKETS_PER_TASK * get_shuffle_partitions(spark),
    )
    salted_chunks = materialize(hashed_chunks.withColumn("lane", salt))

    # Safe to collect: there are at most `capacity` distinct lengths, and the plan has only a few slots for each.
    length_counts = dict(
        salted_chunks.where("length > 0").groupBy("length").count().collect()
    )
    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(length_counts, capacity))
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted_chunks.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("ticket")) - 1
    )
    ranked_chunks = salted_chunks.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return unwrap_row_struct(
        ranked_chunks.join(broadcast(slots), join_condition, "left"),
        sequence_id=expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def build_packing_manifest(
    docs: DataFrame, vocabulary: Broadcast, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize and pack `docs`, replacing each chunk's `ids` with an `ids_crc32` checksum to avoid shuffling them."""
    return pack_sequences(
        tokenize_and_chunk(docs, vocabulary, capacity)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids"),
        capacity,
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate `pack_sequences(tokenize_and_chunk(...))` into one row per sequence: `ids`, `length` and `pieces` (chunk positions)."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with one row per pattern and length, giving its rank range and starting sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for chunk_counts, num_sequences in patterns:
        offset = 0
        for length, per_sequence in chunk_counts.items():
            values = (
                length,
                next_rank[length],
                next_rank[length] + per_sequence * num_sequences,
                per_sequence,
                first_sequence,
                offset,
            )
            slots.append(dict(zip(SLOT_SCHEMA.names, values, strict=True)))
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    return pa.Table.from_pylist(slots, SLOT_SCHEMA)
