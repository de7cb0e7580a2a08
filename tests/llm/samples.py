"""Small test corpora. All texts are synthetic."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row id content size shard slot start length score count part rank kept text_hash fingerprint "
    "component_id n_words position window tail"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
_COMMON_WORDS = "the of and to in a is that it was".split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate random text whose word lengths and repetition approximate natural language."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two WORDS",
    "  It's  spaced\n\n\tout , isn't it?!  \n",
    "Ünïcödé İstanbul ΣΑΣ straße é ́x 漢字、かな 😀  x  y 　z\x1c w\x85 v\x00u",
    "a  <|endoftext|> b<|startoftext|>c ￿ d￿",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a b c d e f a b c d e g " * 3,
    "x" * 5000,
    generate_text(60, 1),
    generate_text(60, 1),
    generate_text(30_000, 2),
]

# Every edge-case text, then a null id, a duplicate row, a duplicate id, and the bigint bounds.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=1),
    (None, generate_text(40, 3)),
    (50, generate_text(45, 4)),
    (50, generate_text(45, 4)),
    (50, generate_text(50, 5)),
    (-(2**63), generate_text(20, 6)),
    (2**63 - 1, generate_text(25, 7)),
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with an extra column for each conflicting name."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    """Split text into words in plain Python, as a reference implementation."""
    return re.findall(pattern, (text or "").translate(_LOWER if lower else {}))
