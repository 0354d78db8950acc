"""Corpus jobs over a data directory containing `documents`, `labels`, `embeddings` and `pages` Parquet tables.

Each job applies one operator to a full table and reports on every row. Large outputs, such as
token ids, are replaced with a digest that can be used to audit them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from ledgerloom.llm import (
    boilerplate,
    bpe,
    extraction,
    packing,
    quality,
    repeats,
    search,
)
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.near_duplicates import near_duplicate_components
from ledgerloom.llm.vocabulary import broadcast_vocabulary
from ledgerloom.session import job


@job
def remove_boilerplate_lines(
    spark: SparkSession,
    data_dir: str,
    max_ratio: float = boilerplate.MAX_PAGE_RATIO,
    min_pages: int = boilerplate.MIN_PAGES,
) -> DataFrame:
    """Remove lines that occur frequently across documents from the same source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_boilerplate_lines(docs, "source", max_ratio, min_pages)


@job
def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position and checksum."""
    return packing.build_packing_manifest(
        read_table(spark, data_dir, "documents"),
        broadcast_vocabulary(spark, tokenizer),
        capacity,
    )


@job
def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep in each group."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )


@job
def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50, scale: int = 256
) -> DataFrame:
    """Find the top-k matches by quantized inner product for each embedding whose id is a multiple of `every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", scale).alias("embedding")
    )
    return search.search_top_k(vectors.where(col("vec_id") % every == 0), vectors, k)


@job
def remove_repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = repeats.WINDOW_WORDS
) -> DataFrame:
    """Remove passages found in an earlier document, and report word counts and a digest of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = repeats.remove_duplicate_spans(
        docs, window_words, min(window_words, repeats.ANCHOR_WORDS)
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_removed", normalized_text.alias("kept")
    ).selectExpr(
        "doc_id",
        "n_removed + octet_length(kept) - octet_length(replace(kept, ' ')) + int(kept <> '') AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


@job
def classify_quality(
    spark: SparkSession, data_dir: str, max_labelled: int = quality.MAX_LABELLED
) -> DataFrame:
    """Train a quality classifier on 75% of the labels, holding out the rest, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~quality.is_held_out())
    model = quality.fit_quality_model(docs, train_labels, max_labelled)
    return quality.score_quality(docs, model).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


@job
def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


@job
def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Round-trip every document through the tokenizer, and report its token count and digests of the ids and decoded text."""
    vocabulary = broadcast_vocabulary(spark, tokenizer)
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )
