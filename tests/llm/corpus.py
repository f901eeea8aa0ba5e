"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmart.sources.literals import create_literal_table

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_carried _salt _band block digest host ids kept lot n_shingles n_tokens n_words origin predicted row score "
    "size taken text_hash tie tree a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two Words",
    "it's  they'll\n\n 've ''s !!'s",
    "trailing spaces   ",
    "no\xa0break \xa0 x \N{IDEOGRAPHIC SPACE}y \x85z \N{EM SPACE} \x1c\x1d \x1f",
    "nul\x00byte \x7f",
    "ÉCOLE École école ΟΔΟΣ İ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    "漢字かな交じり文 😀😀 𝔘𝔫𝔦",
    "before<|endoftext|>after <|endoftext|> <|startoftext|> <|endof",
    "1234567890 3.14 -7",
]


def generate_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(number: int) -> str:
    return "".join(
        ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze")[int(d)]
        for d in f"{number:02d}"
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples. The source defaults to "web"."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_literal_table(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return df.repartition(n_partitions) if padded_rows else df


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, null IDs, a duplicate ID and a duplicate row."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text("long", long_text_words)),
        (-5, generate_text(1, 80)),
    ]
    rows += [
        (None, generate_text(2, 70)),
        (None, None),
        (101, generate_text(3, 60)),
        (101, generate_text(4, 60)),
    ]
    return rows + [(102, generate_text(5, 90))] * 2


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def library(filename: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


def get_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching ``sorted_rows`` for tables without floating-point columns."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
