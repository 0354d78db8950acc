"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. Every stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from ledgerloom.llm.boilerplate import drop_boilerplate_lines
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.packing import build_packing_manifest
from ledgerloom.llm.quality import fit_quality_model, is_held_out, filter_by_quality
from ledgerloom.llm.repeats import remove_duplicate_spans
from ledgerloom.llm.vocabulary import broadcast_vocabulary
from ledgerloom.session import job, resolve_output_dir


@job
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keeps all documents if there are no usable labels."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return filter_by_quality(docs, fit_quality_model(docs, labels))


@job
def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from documents. No rows are dropped, and null text stays null."""
    return _apply_text_changes(
        drop_boilerplate_lines(
            docs.select("source", "text", struct("*").alias("document"))
        )
    )


@job
def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words or no ID are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


@job
def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document. No rows are dropped."""
    return _apply_text_changes(
        remove_duplicate_spans(
            docs.select("doc_id", "text", struct("*").alias("document"))
        )
    )


@job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into 1024-token sequences. Null text is treated as empty."""
    return build_packing_manifest(docs, broadcast_vocabulary(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_substrings),
    ("best_fit_packing", pack_sequences),
]


@job
def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final output. Empty input yields empty output.

    Each stage's output is written as Parquet under `out_dir` (by default a new subdirectory of the shared
    checkpoint directory) and read back for the next stage. Existing data is never overwritten.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _apply_text_changes(updated_df: DataFrame) -> DataFrame:
    """Flatten the `document` struct, replacing its `text` and updating `n_chars` if present."""
    document = col("document").withField("text", col("text"))
    if "n_chars" in updated_df.schema["document"].dataType.names:
        document = document.withField(
            "n_chars", coalesce(length("text").cast("long"), col("document.n_chars"))
        )
    return updated_df.select(document.alias("document")).select("document.*")
