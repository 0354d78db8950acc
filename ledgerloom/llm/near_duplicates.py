"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

1. Documents with identical shingle sets are linked to the one with the lowest id, and only that
   one continues to the next steps.
2. The lowest id in each LSH bucket is its *pivot*. All documents that share a bucket with a pivot
   form its *candidate group*, so the groups cover every candidate pair without enumerating pairs.
3. Each group is hash-partitioned into blocks of bounded size. One task compares a block and its
   pivot on their full shingle sets, and returns a spanning forest rather than every edge.
4. In a multi-block group, edges between blocks may still merge components. Groups that already form
   one component, as large clusters of near duplicates do, are skipped. Documents with too few
   shingles in other components, such as pages built from one template, are pruned. Only remaining
   documents outside the group's largest component are compared with the rest, block by block.

Group sizes are not capped: every candidate pair is either compared or proven not to affect the components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from ledgerloom.functions import named_exprs
from ledgerloom.llm.batches import to_list_array, split_batches, counts_to_offsets
from ledgerloom.llm.corpus import wrap_row_struct, select_id_and_text, unwrap_row_struct
from ledgerloom.llm.minhash import (
    Banding,
    iter_shingle_sets,
    compute_minhash_signatures,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import (
    broadcast_if_small,
    lookup_join,
    sparse_lookup_join,
)
from ledgerloom.operators.lineage import (
    materialize,
    materialize_and_count,
    materialize_measured,
)

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Target number of documents per block. A long document counts as one more for every SHINGLES_PER_DOC shingles.
BLOCK_DOCS = 512
SHINGLES_PER_DOC = 512
MAX_MATRIX_CELLS = 1 << 22


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the lowest id in its component) and `kept` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets (see `iter_shingle_sets`)
    is at least `threshold`. Texts that are null or have no words are never linked. Rows with a null id
    are never linked either; they are kept and get a null component. Rows with the same id share a
    component. Other columns are ignored, and an empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1.")
    matcher = JaccardMatcher(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    signatures = materialize(
        compute_minhash_signatures(
            docs, shingle_words, Banding.for_threshold(threshold)
        )
    )
    valid_signatures = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")

    canonical_ids = (
        valid_signatures.groupBy("digest")
        .agg(*named_exprs(a="min(doc_id)", rows="count(*)"))
        .where("rows > 1")
    )
    with_canonical_id = sparse_lookup_join(
        valid_signatures, canonical_ids.drop("rows"), "digest", how="left"
    )
    exact_duplicate_edges = with_canonical_id.where("a < doc_id").selectExpr(
        "a", "doc_id AS b"
    )
    groups, multi_block_count = materialize_and_count(
        _build_candidate_groups(
            with_canonical_id.where("a IS NULL OR a = doc_id"), block_docs
        ),
        "blocks > 1",
    )
    candidate_ids = groups.selectExpr(
        "explode(array(pivot, doc_id)) AS doc_id"
    ).distinct()
    texts = materialize(
        sparse_lookup_join(select_id_and_text(docs), candidate_ids, "doc_id").distinct()
    )

    labels = _compute_component_labels(
        exact_duplicate_edges.union(_find_edges_within_blocks(groups, texts, matcher))
    )
    if multi_block_count:
        multi_block_members = _add_component_ids(groups.where("blocks > 1"), labels)
        cross_block_edges, edge_count = materialize_and_count(
            _find_edges_between_blocks(multi_block_members, texts, matcher, block_docs)
        )
        if edge_count:
            labels = _compute_component_labels(
                labels.selectExpr("component_id AS a", "doc_id AS b").union(
                    cross_block_edges
                )
            )
    labelled = _add_component_ids(signatures.select("doc_id", "n_shingles"), labels)
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that `near_duplicate_components` keeps, with all columns, deduplicated by non-null `doc_id`."""
    id_counts = (
        near_duplicate_components(docs, shingle_words, threshold)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids, metrics = materialize_measured(
        id_counts.where("doc_id IS NOT NULL AND (NOT kept OR count > 1)"),
        rows="count(*)",
        repeated="count_if(kept)",
    )
    wrapped_docs = wrap_row_struct(docs, doc_id=col("doc_id").cast("long"))
    deduplicated = sparse_lookup_join(
        wrapped_docs, duplicate_ids, "doc_id", how="left_anti", size=metrics["rows"]
    )
    if metrics["repeated"]:
        repeated_id_rows = sparse_lookup_join(
            wrapped_docs,
            duplicate_ids.where("kept"),
            "doc_id",
            size=metrics["repeated"],
        )
        deduplicated = deduplicated.unionByName(
            repeated_id_rows.groupBy("doc_id").agg(
                *named_exprs(row="max_by(row, xxhash64(string(row)))")
            )
        )
    return unwrap_row_struct(deduplicated)


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts by exact Jaccard similarity, comparing the shingles themselves rather than their hashes."""

    shingle_words: int
    threshold: Fraction

    def links(self, texts: list[bytes]) -> np.ndarray:
        """Return a boolean adjacency matrix of the pairs of `texts` that meet the similarity threshold."""
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        shingle_sets = [
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in self._shingles(text)
                ],
                np.int64,
            )
            for text in texts
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(
            np.repeat(np.arange(len(shingle_sets)), sizes),
            np.concatenate(shingle_sets),
            len(shingle_sets),
        )
        unions = sizes[:, None] + sizes - intersections
        return (intersections > 0) & (
            self.threshold.denominator * intersections
            >= self.threshold.numerator * unions
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[shift:]
                    for shift in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )


def _intersection_sizes(
    set_ids: np.ndarray, elements: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes by matrix multiplication, using only elements that occur in multiple sets."""
    is_shared = np.bincount(elements) > 1
    set_ids = set_ids[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    num_shared = int(is_shared.sum())
    intersections = np.zeros((num_sets, num_sets), np.int64)
    chunk_width = max(1, min(num_shared, MAX_MATRIX_CELLS // num_sets))
    for start in range(0, num_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((num_sets, chunk_width), np.float32)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _build_candidate_groups(
    distinct_signatures: DataFrame, block_docs: int
) -> DataFrame:
    """Return one row per `pivot` and non-pivot `doc_id`, with the document's `weight` and the group's number of `blocks`."""
    weight_expr = f"int(n_shingles div {SHINGLES_PER_DOC}) + 1 AS weight"
    doc_bands = distinct_signatures.selectExpr(
        "doc_id", weight_expr, "explode(bands) AS band"
    )
    pivots = (
        doc_bands.groupBy("band")
        .agg(*named_exprs(pivot="min(doc_id)", last="max(doc_id)"))
        .where("pivot < last")
    )
    members = sparse_lookup_join(doc_bands, pivots.drop("last"), "band").where(
        "pivot < doc_id"
    )
    members = materialize(members.select("pivot", "doc_id", "weight").distinct())
    return lookup_join(
        members,
        members.groupBy("pivot").agg(
            *named_exprs(blocks=_block_count_expr("true", block_docs))
        ),
        "pivot",
    )


def _block_count_expr(condition: str, block_docs: int) -> str:
    """Return a SQL aggregate for the number of blocks needed by the members that match `condition`."""
    return f"least(count_if({condition}), ceil(sum(if({condition}, weight, 0)) / {block_docs}))"


def _find_edges_within_blocks(
    groups: DataFrame, texts: DataFrame, likeness: JaccardMatcher
) -> DataFrame:
    tile_assignments = groups.selectExpr(
        "pivot",
        "pmod(xxhash64(doc_id), blocks) AS tile",
        "explode(array(pivot, doc_id)) AS doc_id",
    )
    return _compare(
        tile_assignments.distinct().withColumn("component_id", col("doc_id")),
        texts,
        likeness,
    )


def _find_edges_between_blocks(
    members: DataFrame, texts: DataFrame, likeness: JaccardMatcher, block_docs: int
) -> DataFrame:
    """Find edges between components that have `members` in different blocks of the same candidate group."""
    multi_component_groups = (
        members.groupBy("pivot")
        .agg(*named_exprs(mixed="min(component_id) < max(component_id)"))
        .where("mixed")
    )
    members, member_count = materialize_and_count(
        lookup_join(members, multi_component_groups.drop("mixed"), "pivot")
    )
    if not member_count:
        return members.selectExpr("pivot AS a", "doc_id AS b")
    members = materialize(_prune_candidates(members, texts, likeness))

    component_sizes = members.groupBy("pivot", "component_id").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        *named_exprs(largest="max_by(component_id, struct(count, component_id))")
    )
    members = materialize(
        lookup_join(members, largest_components, "pivot").withColumn(
            "stray", expr("component_id <> largest")
        )
    )
    grid_shapes = members.groupBy("pivot").agg(
        *named_exprs(
            down=_block_count_expr("stray", block_docs),
            across=_block_count_expr("true", block_docs),
        )
    )
    # Replicate each member to one column of its group's tile grid, and each `stray` (outside the largest component) to one row too.
    row_tiles_expr = "transform(sequence(0, across - 1), n -> pmod(xxhash64(doc_id), down) * across + n)"
    column_tiles_expr = "transform(sequence(0, down - 1), n -> n * across + pmod(xxhash64(doc_id), across))"
    tile_expr = f"explode(if(stray, array_union({row_tiles_expr}, {column_tiles_expr}), {column_tiles_expr})) AS tile"
    tile_assignments = lookup_join(
        members, grid_shapes.where("down > 0"), "pivot"
    ).selectExpr("pivot", tile_expr, "doc_id", "component_id")
    return _compare(tile_assignments, texts, likeness)


def _prune_candidates(
    members: DataFrame, texts: DataFrame, likeness: JaccardMatcher
) -> DataFrame:
    """Keep only members that share enough shingles with other components to possibly match within their group.

    At threshold t, matching sets of sizes m and n share at least t * m and at least t * (m + n) / (1 + t) shingles.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = list(
                iter_shingle_sets(batch["text"], likeness.shingle_words)
            )
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                counts_to_offsets([len(hashes) for hashes in shingle_sets]),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    member_texts = lookup_join(
        texts, members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    doc_shingles = materialize(
        member_texts.mapInArrow(
            hash_shingles, "doc_id long, component_id long, shingles array<long>"
        )
    )
    occurrences = doc_shingles.selectExpr(
        "doc_id",
        "component_id",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg(*named_exprs(crosses="min(component_id) < max(component_id)"))
        .where("crosses")
    )
    overlap_counts = (
        lookup_join(occurrences, shared_shingles, "shingle")
        .groupBy("doc_id")
        .agg(*named_exprs(shared="count(*)", size="bigint(min(size))"))
    )

    numerator, denominator = likeness.threshold.as_integer_ratio()
    members = materialize(
        lookup_join(
            members,
            overlap_counts.where(f"{denominator} * shared >= {numerator} * size"),
            "doc_id",
        )
    )
    min_sizes = members.groupBy("pivot").agg(*named_exprs(smallest="min(size)"))
    return lookup_join(members, min_sizes, "pivot").where(
        f"{denominator + numerator} * shared >= {numerator} * (size + smallest)"
    )


def _compare(seats: DataFrame, texts: DataFrame, likeness: JaccardMatcher) -> DataFrame:
    """Compare the documents that `seats` assigns to each tile, and return spanning edges (`a`, `b`) between component ids."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        adjacency = likeness.links(tile["text"].cast(pa.large_binary()).to_pylist())
        roots = np.full(len(tile), -1)
        for root in range(len(tile)):
            frontier = [root] if roots[root] < 0 else []
            while len(frontier):
                roots[frontier] = root
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        component_ids = tile["component_id"].to_numpy()
        return pa.table({"a": component_ids[roots], "b": component_ids}).filter(
            component_ids[roots] != component_ids
        )

    return (
        lookup_join(seats, texts, "doc_id")
        .groupBy("pivot", "tile")
        .applyInArrow(find_spanning_edges, "a long, b long")
    )


def _compute_component_labels(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        connected_components(edges).selectExpr(
            "node AS doc_id", "component AS component_id"
        )
    )


def _add_component_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(rows, labels, "doc_id", how="left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
