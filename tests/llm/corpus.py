"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row text_hash node label fold features prediction probability raw words position kept"
    " line lines group rank bucket shingle item vector block a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\0",
    "?!",
    "one",
    "It's İstanbul, ΣΑΣ; e\u0301 ½ 東京 😀 <|endoftext|>x\r\n\ttab\u00a0\u2003 end  ",
    "many words of little meaning " * 12_000,
    "x" * 150_001,
    "1" * 50_000,
]
# The edge-case texts, then a duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (6, "one"),
    (6, "another"),
    (None, "nobody's text"),
]

EDGE_CASE_FRAGMENTS = [
    *"'srtevlmdaA 1.,!\n\t\r",
    *(
        "  ",
        "'ll",
        "'re",
        "the",
        "ing",
        " of",
        "aaaaaaa",
        "========",
        "2024",
        "\u00a0",
        "\x85",
    ),
    *(
        "é",
        "e\u0301",
        "ß",
        "İ",
        "Σ",
        "½",
        "東",
        "😀",
        "\u2003",
        "\x1c",
        "<|endoftext|>",
    ),
]
edge_case_text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=120
).map("".join)
deterministic_settings = settings(
    deadline=None, max_examples=200, derandomize=True, database=None
)


def table(spark: SparkSession, rows, id_column: str = "doc_id") -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts}))


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words. Different seeds are very unlikely to share a 5-gram."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def read_document_texts(source_dir: str) -> dict[int, str]:
    rows = pq.read_table(Path(source_dir, "documents.parquet")).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def edit_distance(left, right) -> int:
    previous = list(range(len(right) + 1))
    for row, left_symbol in enumerate(left, 1):
        current = [row]
        for diagonal, above, right_symbol in zip(previous, previous[1:], right):
            current.append(
                min(
                    diagonal + (left_symbol != right_symbol), above + 1, current[-1] + 1
                )
            )
        previous = current
    return previous[-1]
