"""Substring deduplication by seed and extend: find passages that also occur in an earlier document.

1. Every text is winnowed to anchors, about one per sixteen words (see `seeds`).
2. Each anchor is joined only to its earliest occurrence in the corpus, so a passage shared by
   n documents yields O(n) matches rather than O(n^2).
3. Each match is extended in both directions by comparing words, and kept if it is long enough.
4. Where a document diverges from that earliest occurrence, it may still match another document.
   The few unmatched windows become new seeds and go through steps 2 and 3 again.

The result is exact: hashes only generate candidates, and a collision just costs one more pass.
Texts are joined in *blocks* of a few hundred words, so a very long or heavily duplicated document
is never shuffled in full for each document it matches.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ledgerloom.functions import named_exprs
from ledgerloom.llm.batches import split_batches
from ledgerloom.llm.corpus import (
    wrap_row_struct,
    select_id_and_text,
    unwrap_row_struct,
    sanitize_text,
)
from ledgerloom.llm.seeds import (
    REPEAT_TYPE,
    WordSpan,
    extend,
    compress_periodic_seeds,
    expand_periodic_seeds,
    find_unmatched_spans,
    build_window_seeds,
    winnow,
)
from ledgerloom.operators.joins import lookup_join, sparse_lookup_join
from ledgerloom.operators.lineage import materialize, materialize_measured

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
BLOCK_WORDS = 512

# `variant` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ("doc_id", "variant")
BLOCK_KEY = (*DOCUMENT_KEY, "block")
SOURCE_BLOCK_KEY = ("source_id", "source_variant", "source_block")
ROLE_COLUMNS = ("is_target", "is_source")
SEEDS_DDL = (
    "seeds array<struct<hash: long, position: int, first: int, last: int, period: int>>"
)
REPEATS_DDL = "repeats array<struct<start: int, end: int, source_start: int>>"


def remove_duplicate_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each row, and add the removed word count as `n_removed`.

    Each word is removed with its trailing whitespace; the rest of `text` is unchanged. Null text stays
    null. Other columns are preserved, except an existing `n_removed`. Empty input gives empty output.
    """
    spans = _compute_spans(docs, window_words, anchor_words, block_words).groupBy(
        *DOCUMENT_KEY
    )
    spans, metrics = materialize_measured(
        spans.agg(
            *named_exprs(
                spans="sort_array(collect_list(struct(start, end)))",
                n_removed="sum(end - start)",
            )
        ),
        spans="coalesce(sum(size(spans)), 0)",
    )
    rows = wrap_row_struct(
        docs, doc_id=col("doc_id").cast("long"), variant=F.hash(sanitize_text("text"))
    )
    rows = sparse_lookup_join(
        rows, spans, *DOCUMENT_KEY, how="left", size=metrics["spans"]
    )
    # Prepend a sentinel word to preserve leading whitespace, so word n is at index n + 1 of `pieces`.
    pieces_sql = r"regexp_extract_all(concat('. ', row.text), '\\S+\\s*', 0)"
    retained_sql = """zip_with(array_prepend(spans.end, -1), array_append(spans.start, size(pieces)),
        (after, before) -> slice(pieces, after + 2, before - after))"""
    deduplicated_sql = f"transform(array({pieces_sql}), pieces -> substr(array_join(flatten({retained_sql}), ''), 3))[0]"
    text = expr(f"if(spans IS NULL, row.text, {deduplicated_sql})")
    return unwrap_row_struct(rows, text=text, n_removed=coalesce("n_removed", lit(0)))


def find_duplicate_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the maximal word spans (`doc_id`, `start`, `end`) covered by windows that also occur under a smaller id.

    Positions are zero-based word offsets and `end` is exclusive. `source_id` is the earliest document the
    span was matched with. Windows are compared on the original input, and repeats within one id do not count.
    Texts that are null or shorter than a window have no spans, and rows with a null id are ignored. Duplicate
    rows yield their spans once. Only `window_words` affects the spans; the other sizes tune performance.
    """
    return _compute_spans(docs, window_words, anchor_words, block_words).select(
        "doc_id", "start", "end", "source_id"
    )


def _compute_spans(
    docs: DataFrame, window_words: int, anchor_words: int, block_words: int
) -> DataFrame:
    if not 0 < anchor_words <= window_words:
        raise ValueError("An anchor must have at least one word and fit in a window.")
    texts = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("variant", F.hash("text"))
    )
    block_pairs = _find_candidate_block_pairs(
        materialize(_anchors(texts, window_words, anchor_words, block_words)),
        block_words,
    )
    blocks = materialize(
        _load_block_words(
            texts, _get_block_roles(block_pairs), window_words, block_words
        )
    )
    pass_results = []
    while True:
        extended, metrics = materialize_measured(
            _extend_seed_matches(block_pairs, blocks, window_words, block_words),
            seeds="sum(size(seeds))",
        )
        pass_results.append(
            extended.where("source_id < doc_id").select(
                *DOCUMENT_KEY, "source_id", inline("repeats")
            )
        )
        if not metrics["seeds"]:
            return _merge_overlapping_spans(reduce(DataFrame.union, pass_results))
        block_pairs = _find_candidate_block_pairs(extended, block_words)
        targets = blocks.where("is_target").select(*BLOCK_KEY, "words")
        blocks = materialize(
            sparse_lookup_join(targets, _get_block_roles(block_pairs), *BLOCK_KEY)
        )


def _anchors(
    texts: DataFrame, window_words: int, anchor_words: int, block_words: int
) -> DataFrame:
    def select_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            seeds = compress_periodic_seeds(
                winnow(batch["text"], window_words, anchor_words), block_words
            )
            yield batch.drop_columns("text").append_column("seeds", seeds)

    return texts.mapInArrow(
        select_anchors, f"doc_id long, variant int, {SEEDS_DDL}"
    ).withColumn("block", lit(None).cast("int"))


def _find_candidate_block_pairs(seeds_df: DataFrame, block_words: int) -> DataFrame:
    """Return (target, source) block pairs with their `hits`: target seeds whose earliest occurrence is in the source."""
    seeds = seeds_df.select(*BLOCK_KEY, inline("seeds"))
    seeds = seeds.withColumn(
        "block", expr(f"coalesce(block, int(position div {block_words}))")
    )
    location_sql = "struct(doc_id AS source_id, variant AS source_variant, position AS source_position, block AS source_block)"
    earliest = (
        seeds.groupBy("hash")
        .agg(*named_exprs(source=f"min({location_sql})", uses="count(*)"))
        .where("uses > 1")
    )
    joined = sparse_lookup_join(seeds, earliest.drop("uses"), "hash")
    # If a periodic series is itself the earliest occurrence, match its remaining seeds against its first.
    is_later = expr(f"source < {location_sql}")
    hits = joined.where(is_later | (col("period") > 0)).withColumns(
        {
            "first": when(is_later, col("first")).otherwise(col("position") + 1),
            "position": when(is_later, col("position")).otherwise(
                col("position") + col("period")
            ),
        }
    )
    agg_exprs = named_exprs(
        hits="sort_array(collect_set(struct(position, first, last, period, source_position)))"
    )
    return materialize(
        hits.select("*", "source.*")
        .groupBy(*BLOCK_KEY, *SOURCE_BLOCK_KEY)
        .agg(*agg_exprs)
    )


def _get_block_roles(block_pairs: DataFrame) -> DataFrame:
    """Return each block in `block_pairs`, flagged as a target, a source or both."""
    unpivot_sql = f"stack(2, {', '.join(BLOCK_KEY)}, true, {', '.join(SOURCE_BLOCK_KEY)}, false) AS ({', '.join(BLOCK_KEY)}, target)"
    return (
        block_pairs.selectExpr(unpivot_sql)
        .groupBy(*BLOCK_KEY)
        .agg(*named_exprs(is_target="any(target)", is_source="any(NOT target)"))
    )


def _load_block_words(
    texts: DataFrame, roles: DataFrame, window_words: int, block_words: int
) -> DataFrame:
    """Add each block's `words` to `roles`, including one window of context on either side."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            block_texts = []
            for text, blocks in zip(
                batch["text"].cast("binary").to_pylist(),
                batch["blocks"].to_pylist(),
                strict=True,
            ):
                words = text.split()
                block_texts += [
                    b" ".join(
                        words[
                            _block_context_slice(
                                block["block"], window_words, block_words
                            )
                        ]
                    )
                    for block in blocks
                ]
            yield pa.RecordBatch.from_struct_array(
                batch["blocks"].flatten()
            ).append_column("words", pa.array(block_texts))

    blocks_by_doc, metrics = materialize_measured(
        roles.groupBy(*DOCUMENT_KEY).agg(
            collect_list(struct(*roles.columns)).alias("blocks")
        ),
        blocks="coalesce(sum(size(blocks)), 0)",
    )
    matched_texts = sparse_lookup_join(
        texts, blocks_by_doc, *DOCUMENT_KEY, size=metrics["blocks"]
    )
    return matched_texts.mapInArrow(
        extract_blocks, f"{roles.schema.toDDL()}, words binary"
    )


def _block_context_slice(block: int, window_words: int, block_words: int) -> slice:
    """Return the range of words that the windows of a block's seeds can cover."""
    return slice(
        max(block * block_words - window_words, 0),
        (block + 1) * block_words + window_words,
    )


def _extend_seed_matches(
    block_pairs: DataFrame, blocks: DataFrame, window_words: int, block_words: int
) -> DataFrame:
    """Extend each block pair's hits into `repeats`, and emit the unmatched windows as `seeds` for the next pass."""

    def to_word_span(block: int, words: bytes) -> WordSpan:
        return WordSpan(
            _block_context_slice(block, window_words, block_words).start, words.split()
        )

    def extend_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="words"):
            repeats, unmatched = [], []
            for pair in batch.to_pylist():
                target = to_word_span(pair["block"], pair["words"])
                hits = list(expand_periodic_seeds(pair["hits"]))
                source = to_word_span(pair["source_block"], pair["source_words"])
                repeats.append(extend(target, source, hits, window_words))
                unmatched.append(
                    find_unmatched_spans(target, hits, repeats[-1], window_words)
                )
            keys = {name: batch[name] for name in (*BLOCK_KEY, "source_id")}
            seeds = build_window_seeds(unmatched, window_words)
            yield pa.record_batch(
                keys
                | {"repeats": pa.array(repeats, pa.list_(REPEAT_TYPE)), "seeds": seeds}
            )

    # The source key can be skewed: a source may pair with much of the corpus, but a target with at most one block per seed.
    targets, sources = (
        blocks.where(role).select(*BLOCK_KEY, "words").dropDuplicates(BLOCK_KEY)
        for role in ROLE_COLUMNS
    )
    joined = lookup_join(
        block_pairs, sources.toDF(*SOURCE_BLOCK_KEY, "source_words"), *SOURCE_BLOCK_KEY
    ).join(targets, list(BLOCK_KEY))
    return joined.mapInArrow(
        extend_hits,
        f"doc_id long, variant int, block int, source_id long, {REPEATS_DDL}, {SEEDS_DDL}",
    )


def _merge_overlapping_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent repeats into single spans."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = repeats.withColumn("opens", col("start") > prev_max_end)
    span_groups = flagged.withColumn(
        "span", count_if("opens").over(doc_window)
    ).groupBy(*DOCUMENT_KEY, "span")
    return span_groups.agg(
        *named_exprs(start="min(start)", end="max(end)", source_id="min(source_id)")
    )
