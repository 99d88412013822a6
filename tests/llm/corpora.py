"""Small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "file",
        "digest",
        "score",
        "spans",
        "ids",
        "start",
        "kept",
        "parent",
        "cell",
        "_salt",
        "a.b",
    ),
    *("bounds", "part", "mask", "words", "count", "toxic", "terms", "rank"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's   SPACED,  oddly.\n\n\nAnd.then,on     it　goes\u0085 there  ",
    "café İstanbul ΟΔΟΣ ẞ 日本語のテキスト 🙂🙂 👩‍👩‍👧 \x00\x1c\x7f",
    "a  <|endoftext|> b<|startoftext|>\n <|endoftext|><|ENDOFTEXT|>",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ........... 1234567 3.14,15 don't I'LL",
    "ab" * 3_000,
    "the same line again\n" * 4_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words with two to four syllables each and few repeats."""
    rng = random.Random(seed)
    syllables = (
        "an ber cho del en fi gor ha in jo ka lu mi no pra que ri sta tu ve".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, then a duplicate row, an ID with two texts, null IDs and min/max int64 IDs."""
    duplicate_id_rows = [
        (50, generate_text(1, 30)),
        (50, generate_text(1, 30)),
        (51, generate_text(2, 30)),
        (51, generate_text(3, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, generate_text(4, 30)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]


def to_documents_table(
    rows: Sequence[tuple], extra_columns: Sequence[str] = CONFLICTING_COLUMN_NAMES
) -> pa.Table:
    """Build a documents table from (`doc_id`, `text`) rows, adding partly null metadata columns and `extra_columns`."""
    texts = [text for _, text in rows]
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(
                [(None, "web", "books")[i % 3] for i in range(len(rows))], pa.string()
            ),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in extra_columns
            },
        }
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with multiple partitions from the rows."""
    return spark.createDataFrame(to_documents_table(rows)).repartition(3)


def write_data_dir(
    data_dir,
    rows: Sequence[tuple],
    labels: Sequence[tuple] = (),
    items: Sequence[tuple] = (),
) -> str:
    """Write documents, (`doc_id`, `toxic`) labels and benchmark items to `data_dir` and return its path.

    Non-toxic documents are labelled as high quality.
    """
    pq.write_table(to_documents_table(rows), f"{data_dir}/documents.parquet")
    label_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in labels], pa.int64()),
        "quality": pa.array(
            [None if toxic is None else 1 - toxic for _, toxic in labels], pa.int32()
        ),
        "toxic": pa.array([toxic for _, toxic in labels], pa.int32()),
    }
    pq.write_table(pa.table(label_columns), f"{data_dir}/labels.parquet")
    pq.write_table(
        to_documents_table(items).rename_columns({"doc_id": "item_id"}),
        f"{data_dir}/benchmark.parquet",
    )
    return str(data_dir)


def read_document_rows(data_dir: str) -> list[tuple[int, str]]:
    """Read the (`doc_id`, `text`) rows of the documents table in `data_dir`."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
