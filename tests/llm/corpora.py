"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerloom.llm.sql import read_job_sql
from tests.comparing import collect_sorted

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """a b band block boilerplate component_id count digest end hash kept lane leaf line lines pivot position
    rank row seeds shard site spans ticket variant words document odd.name""".split()

# Texts built from fragments that hit the edge cases of byte-level pre-tokenization.
EDGE_CASE_CHARACTERS = " \n\t\x1c\x85\u00a0\u2003\u3000'.1aé日の😀©"
EDGE_CASE_FRAGMENTS = [
    *EDGE_CASE_CHARACTERS,
    " ",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words that are unlikely to overlap with those from any other seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(4, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, to: str = "CHANGED") -> str:
    return " ".join(
        to if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_documents(spark, rows: list[tuple]):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, duplicate rows and IDs, extreme IDs, unusual characters and a very long text."""
    return [
        (-(2**63), generate_text(901, 70)),
        (2**63 - 1, generate_text(901, 70)),
        (None, generate_text(901, 70)),
        (None, None),
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "one"),
        (905, generate_text(905, 80)),
        (905, generate_text(905, 80)),
        (906, generate_text(906, 60)),
        (906, generate_text(907, 65)),
        (907, "nul\x00byte 😀 日本語 non\u00a0breaking <|endoftext|> it's  two"),
        (908, generate_text(908, 40_000)),
    ]


def read_sample_rows(folder: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"]) for row in table.to_pylist()]


def assert_job_matches_its_sql(spark, job, folder: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.sql(read_job_sql(job.__name__))
        result_df = job(spark, folder)
        assert result_df.columns == expected.columns
        assert Counter(collect_sorted(result_df)) == Counter(expected.fetchall())
