"""Line deduplication by per-host frequency.

A line is boilerplate for a host if it appears on too large a fraction of that host's pages. The same
line is kept on hosts where it is rare. Only line hashes are counted, using partial
aggregation, so a host or line that dominates the corpus does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    size,
    sort_array,
    split,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
)

from ledgerloom.llm.corpus import wrap_row_struct, unwrap_row_struct
from ledgerloom.operators.joins import broadcast_if_small, lookup_join
from ledgerloom.operators.lineage import materialize_measured

MAX_PAGE_RATIO = 0.01
MIN_PAGES = 5

WHITESPACE_CHARS = " \t\r\x0b\x0c"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate_lines(
    docs_df: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_PAGE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from each row's `text` and add `n_lines` and `n_dropped`.

    See `find_boilerplate_lines` for the criteria; all other lines keep their content and order. Null text
    stays null and has zero lines, and a page containing only boilerplate becomes empty. Other columns
    are preserved unless they share a name with the new ones. Empty input produces empty output.
    """
    # Regardless of page count, a host's boilerplate list is at most 1 / max_ratio times as long as its average page.
    boilerplate_by_site = find_boilerplate_lines(
        docs_df, host, max_ratio, min_pages
    ).groupBy("site")
    boilerplate_by_site, stats = materialize_measured(
        boilerplate_by_site.agg(sort_array(collect_list("line")).alias("boilerplate")),
        entries="coalesce(sum(size(boilerplate)), 0)",
        longest="coalesce(max(size(boilerplate)), 1)",
    )
    pages_df = wrap_row_struct(
        docs_df, site=_hash_host(host), lines=split("text", "\n")
    )
    pages_df = lookup_join(
        pages_df,
        broadcast_if_small(boilerplate_by_site, stats["entries"]),
        "site",
        how="left",
    )
    content_lines = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(
            _hash_line(line), col("boilerplate"), stats["longest"]
        ),
    )
    cleaned_df = pages_df.select(
        "row",
        size("lines").alias("before"),
        explode(array(content_lines)).alias("kept"),
    )
    return unwrap_row_struct(
        cleaned_df,
        text=array_join("kept", "\n"),
        n_lines=expr("bigint(greatest(before, 0))"),
        n_dropped=expr("bigint(greatest(before - size(kept), 0))"),
    )


def find_boilerplate_lines(
    docs_df: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_PAGE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find the lines that appear on more than `max_ratio` of a host's pages.

    Returns the hashes `site` and `line` and the counts `pages` and `site_pages`.
    A line must also appear on at least `min_pages` pages, or small hosts would lose all their text. A line
    exactly at the ratio is not boilerplate. Lines are trimmed before comparison, counted once per page,
    and ignored if blank. Every row counts as a page, including duplicates and rows without
    text, and all rows with a null host are grouped as one site.
    """
    site_hash = _hash_host(host).alias("site")
    line_hashes = array_distinct(transform(split("text", "\n"), _hash_line))
    lines_df = docs_df.select(
        site_hash, explode_outer(line_hashes).alias("line")
    ).where("line IS NOT NULL")
    frequent_lines_df = (
        lines_df.groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    site_totals_df = (
        docs_df.select(site_hash).groupBy("site").agg(count("*").alias("site_pages"))
    )
    return lookup_join(frequent_lines_df, site_totals_df, "site").where(
        col("pages") / col("site_pages") > max_ratio
    )


def _hash_host(host: Column | str) -> Column:
    return xxhash64(host)


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = trim(line, lit(WHITESPACE_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _sorted_array_contains(
    value: Column, sorted_values: Column, max_length: int
) -> Column:
    """Binary search for `value` in a sorted array of at most `max_length` elements; false if either is null."""
    steps = array(
        *(lit(1 << power) for power in reversed(range(max_length.bit_length())))
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(sorted_values, index + step - 1) < target, index + step
            ).otherwise(index)

        return get(sorted_values, aggregate(steps, lit(0), advance)) == target

    return coalesce(exists(array(value), binary_search), lit(False))
