"""The executor-side steps of seed and extend: winnowing a text and extending a match.

A *window* is a word n-gram of the minimum match length, identified by the position of its first
word. A *seed* is an n-gram at `position` that represents the windows from `first` to `last`, all
of which contain it. Identical windows always have identical seeds at the same relative offset.

Periodic text, such as a repeated word pair, produces the same seed every few words. Such a series
is compressed into one seed with a `period`, and only expanded again for the extension step.
"""

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import to_list_array, counts_to_offsets, concat_ranges
from ledgerloom.llm.words import hash_ngrams, split_words, hash_words

SEED_TYPE = pa.struct(
    {"hash": pa.int64()}
    | dict.fromkeys(["position", "first", "last", "period"], pa.int32())
)
REPEAT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "source_start": pa.int32()}
)

# A match as (target start, target end, source start).
Repeat = tuple[int, int, int]


class WordSpan(NamedTuple):
    """Consecutive `words` of a document, beginning at word position `start`."""

    start: int
    words: list[bytes]


def winnow(
    texts: pa.Array, window_words: int, anchor_words: int, starts: np.ndarray | int = 0
) -> pa.ListArray:
    """Return each text's seeds: the `anchor_words`-gram with the minimum hash in each window, leftmost on ties.

    Adjacent windows usually select the same n-gram (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
    If the texts are document fragments, `starts` gives the position of each one's first word.
    """
    words = split_words(texts)
    hashes = hash_ngrams(hash_words(words), anchor_words)
    # Pack the position into the low 32 bits of each key, so the sliding minimum also yields the argmin.
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window_words - anchor_words + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step

    window_counts = np.maximum(np.diff(words.offsets) - window_words + 1, 0)
    windows = concat_ranges(words.offsets[:-1], window_counts)
    anchors = (min_keys[windows] & 0xFFFFFFFF).astype(np.int64)
    first_idx = np.flatnonzero(np.diff(anchors, prepend=-1))
    last_idx = np.flatnonzero(np.diff(anchors, append=-1))
    offsets = np.searchsorted(first_idx, counts_to_offsets(window_counts))
    doc_offsets = np.repeat(words.offsets[:-1] - starts, np.diff(offsets))
    positions = (
        (pos - doc_offsets).astype(np.int32)
        for pos in (anchors[first_idx], windows[first_idx], windows[last_idx])
    )
    columns = [
        hashes[anchors[first_idx]].view(np.int64),
        *positions,
        np.zeros(len(first_idx), np.int32),
    ]
    return to_list_array(pa.StructArray.from_arrays(columns, type=SEED_TYPE), offsets)


def compress_periodic_seeds(seeds: pa.ListArray, block_words: int) -> pa.ListArray:
    """Compress each evenly spaced series of identical seeds into one seed. A series never crosses a block boundary."""
    hashes, positions, first_windows, last_windows, _ = (
        column.to_numpy() for column in seeds.values.flatten()
    )
    offsets = seeds.offsets.to_numpy()
    steps = np.diff(positions, prepend=0, append=0)
    continues_series = np.zeros(len(hashes) + 1, bool)
    continues_series[1:-1] = (hashes[1:] == hashes[:-1]) & (
        first_windows[1:] == positions[:-1] + 1
    )
    continues_series[1:-1] &= np.diff(positions // block_words) == 0
    continues_series[offsets] = False
    continues_series[1:] &= ~continues_series[:-1] | (np.diff(steps) == 0)
    bounds = np.flatnonzero(~continues_series)
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    periods = np.where(last_idx > first_idx, steps[last_idx], 0).astype(np.int32)
    columns = [
        hashes[first_idx],
        positions[first_idx],
        first_windows[first_idx],
        last_windows[last_idx],
        periods,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, type=SEED_TYPE),
        np.searchsorted(bounds, offsets),
    )


def expand_periodic_seeds(hits: list[dict]) -> Iterator[dict]:
    """Yield the individual seeds of each series compressed by `compress_periodic_seeds`."""
    for hit in hits:
        position, first = hit["position"], hit["first"]
        while hit["period"] and position < hit["last"]:
            yield hit | {
                "position": position,
                "first": first,
                "last": position,
                "period": 0,
            }
            position, first = position + hit["period"], position + 1
        yield hit | {"position": position, "first": first, "period": 0}


def extend(
    target: WordSpan, source: WordSpan, hits: list[dict], window_words: int
) -> list[Repeat]:
    """Extend `hits` in both directions and return the maximal matches of at least `window_words` words.

    A hit is a seed of `target` plus the `source_position` of a matching seed. Words are compared
    directly, including the seed's own. Hits must be sorted. A hit is skipped if the previous match
    covers all its windows, so a long duplicate is scanned once regardless of how many seeds it has.
    """
    target_words = target.words
    source_words = source.words
    repeats = []
    for hit in hits:
        if (
            repeats
            and repeats[-1][0] <= hit["first"]
            and hit["last"] + window_words <= repeats[-1][1]
        ):
            continue
        start = end = hit["position"] - target.start
        shift = hit["source_position"] - source.start - start
        min_start = max(0, -shift)
        max_end = min(len(target_words), len(source_words) - shift)
        while (
            start > min_start
            and target_words[start - 1] == source_words[start - 1 + shift]
        ):
            start -= 1
        while end < max_end and target_words[end] == source_words[end + shift]:
            end += 1
        if end - start >= window_words:
            repeats.append(
                (target.start + start, target.start + end, source.start + start + shift)
            )
    maximal = []
    for repeat in sorted(repeats, key=lambda repeat: (repeat[0], -repeat[1])):
        if not maximal or repeat[1] > maximal[-1][1]:
            maximal.append(repeat)
    return maximal


def find_unmatched_spans(
    target: WordSpan, hits: list[dict], repeats: list[Repeat], window_words: int
) -> list[WordSpan]:
    """Return the spans formed by the windows of `hits` that are not contained in any of the maximal `repeats`."""
    repeat_starts = [start for start, _, _ in repeats]
    gaps = []
    for hit in hits:
        window = hit["first"]
        while window <= hit["last"]:
            idx = bisect_right(repeat_starts, window)
            next_window = repeats[idx - 1][1] - window_words + 1 if idx else 0
            if next_window <= window:
                next_window = min([hit["last"] + 1, *repeat_starts[idx : idx + 1]])
                gaps.append(
                    (
                        gaps.pop()[0] if gaps and gaps[-1][1] == window else window,
                        next_window,
                    )
                )
            window = next_window
    offset, words = target
    return [
        WordSpan(first, words[first - offset : end - 1 + window_words - offset])
        for first, end in gaps
    ]


def build_window_seeds(groups: list[list[WordSpan]], window_words: int) -> pa.ListArray:
    """Return a list of seeds for each group, with one seed per window of its spans."""
    spans = [span for group in groups for span in group]
    texts = pa.array([b" ".join(span.words) for span in spans], pa.large_binary())
    seeds = winnow(
        texts,
        window_words,
        window_words,
        np.array([span.start for span in spans], np.int64),
    )
    return to_list_array(
        seeds.values,
        seeds.offsets.to_numpy()[counts_to_offsets([len(group) for group in groups])],
    )
