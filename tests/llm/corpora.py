"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "bucket",
    "blob",
    "spans",
    "score",
    "kept",
    "ids",
    "offset",
    "copy",
    "a.b",
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def generate_text(
    seed: int, n_words: int, syllables: str = "th er in an re on ing ed st ly ou ea"
) -> str:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, "Two  words\n"),
    (7, generate_text(1, 60)),
    (7, generate_text(1, 60)),
    (7, generate_text(2, 40)),
    (None, generate_text(3, 30)),
    (None, generate_text(1, 60)),
    (None, None),
    (-8, generate_text(1, 60).replace(" ", "  ")),
    (2**62, generate_text(4, 30_000)),
    (
        9,
        "It's 12,345 naïve ΟΔΟΣ İstanbul é ́x 日本語 😀\x00\x1c\x85\xa0  <|endoftext|> we'll   \n\n end  ",
    ),
    (10, "o" * 20_001),
    (11, "123 456 !!!"),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    docs = create_df(spark, rows, "doc_id long, text string").repartition(n_partitions)
    return docs.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows) -> list:
    """Sort rows by ``repr`` for a deterministic, null-safe order."""
    return sorted(rows, key=repr)
