"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), in built-in functions only.

A k-mer is a run of k symbols, by default words. It is a *closed syncmer* if, of all the runs of s
symbols inside it, the first or the last has the lowest hash. That depends on nothing outside the
k-mer, so a passage has the same anchors wherever it stands, and an edit changes only the anchors
that it overlaps. About 2 / (k - s + 1) of all k-mers are chosen, and at least one in any k - s.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.functions import named_exprs
from ledgerloom.llm.corpus import sanitize_text

KMER_SIZE = 8
SMER_SIZE = 2

# Patterns that separate symbols. Characters suit scripts that are written without spaces.
WORD_SEPARATOR = r"\s+"
CHAR_SEPARATOR = ""


def fingerprint_documents(
    docs: DataFrame,
    k: int = KMER_SIZE,
    s: int = SMER_SIZE,
    separator: str = WORD_SEPARATOR,
) -> DataFrame:
    """Add each row's `anchors` (see `syncmers`), in place of any column of that name.

    Rows are independent and never shuffled, so null ids, repeated rows and empty tables stay as they are.
    """
    return docs.withColumn(
        "anchors", extract_syncmers(sanitize_text("text"), k, s, separator)
    )


def extract_syncmers(
    text: Column,
    k: int = KMER_SIZE,
    s: int = SMER_SIZE,
    separator: str = WORD_SEPARATOR,
) -> Column:
    """The anchors of a whole text, in order: structs of `position` (in symbols, from 0) and the k-mer's `hash`.

    An edge that ties for the lowest hash counts as lowest. A text too short to have a syncmer has
    one anchor made of all its symbols, and so has a null or empty one.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must lie between 0 and k.")
    inner = k - s + 1

    def anchor(position: Column, symbols: Column) -> Column:
        return struct(position.alias("position"), F.hash(symbols).alias("hash"))

    def closed(hashes: Column) -> Column:
        def lowest_at_edge(start: Column) -> Column:
            return least(hashes[start], hashes[start + inner - 1]) == array_min(
                F.slice(hashes, start + 1, inner)
            )

        return F.filter(sequence(lit(0), size(hashes) - inner), lowest_at_edge)

    def anchors(symbols: Column) -> Column:
        starts = sequence(lit(0), size(symbols) - s)
        inner_hashes = transform(
            starts, lambda start: xxhash64(*(symbols[start + n] for n in range(s)))
        )
        chosen = transform(
            _evaluate_once(inner_hashes, closed),
            lambda start: anchor(start, F.slice(symbols, start + 1, k)),
        )
        whole = array(anchor(lit(0), symbols))
        return _evaluate_once(
            when(size(symbols) >= k, chosen),
            lambda some: when(size(some) > 0, some).otherwise(whole),
        )

    symbols = array_remove(split(coalesce(text, lit("")), separator), "")
    return _evaluate_once(transform(symbols, lambda symbol: xxhash64(symbol)), anchors)


def format_anchors(anchors: Column) -> Column:
    """Anchors as a string of `position:hash` pairs, the hash in hexadecimal."""

    def pair(anchor: Column) -> Column:
        return concat(
            anchor["position"].cast("string"),
            lit(":"),
            F.hex(anchor["hash"].bitwiseAND(0xFFFFFFFF)),
        )

    return array_join(transform(anchors, pair), " ")


def jaccard_similarity(anchors: Column, others: Column) -> Column:
    """The share of the distinct anchors of two texts that both have, from 0 to 1, wherever they stand."""
    ours, theirs = anchors["hash"], others["hash"]
    return size(array_intersect(ours, theirs)) / size(array_union(ours, theirs))


def align_documents(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Where the documents of each pair (`doc_id`, `other_id`) share text, from their `anchors` alone.

    Shared anchors are grouped by `shift`, their position in the other document less that in the
    first. A group gives its number of `anchors` and the `first` and `last` of their positions.
    An anchor that the other document repeats is matched with its earliest occurrence. Repeated
    rows count once, and pairs with a null or unknown id give nothing.
    """
    located = fingerprints.select("doc_id", inline("anchors")).distinct()
    earliest = located.groupBy(col("doc_id").alias("other_id"), "hash").agg(
        *named_exprs(other_position="min(position)")
    )
    shared = (
        pairs.select("doc_id", "other_id")
        .distinct()
        .join(located, "doc_id")
        .join(earliest, ["other_id", "hash"])
    )
    return shared.groupBy(
        "doc_id", "other_id", *named_exprs(shift="other_position - position")
    ).agg(*named_exprs(anchors="count(*)", first="min(position)", last="max(position)"))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once. Named inside a lambda, it would be computed for every element."""
    return transform(array(value), use)[0]
