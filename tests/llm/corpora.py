"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plyhouse.runtime import literal_table
from tests.support import read_table_rows

# Column names that the operators use internally.
CLASHING_NAMES = """id variant document count leaf line lines dropped shape template marks kept host fingerprint leader
    leaks score match pool item ticket offset original n_words n_tokens n_dropped""".split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqé", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with null, empty, blank, long and repetitive texts, and null, duplicate, negative and huge IDs."""
    shared_passage = make_random_text(1, 60)
    duplicate_text = make_random_text(2, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c \n"),
        (4, "one"),
        (5, "Two words"),
        (6, f"{make_random_text(3, 30)}\n{shared_passage}\n{make_random_text(4, 30)}"),
        (
            7,
            f"{shared_passage.replace(' ', '  ', 20)}\r\n\n{make_random_text(5, 70)}\n",
        ),
        (8, duplicate_text),
        (8, duplicate_text),
        (8, f"{make_random_text(6, 55)} {shared_passage}"),
        (9, duplicate_text),
        (None, f"{duplicate_text} {make_random_text(7, 20)}"),
        (None, make_random_text(7, 20)),
        (None, None),
        (
            -3,
            f"naïve café \x00\x00 漢字かな 😀 İSTANBUL ΟΔΟΣ <s> <|endoftext|> ▁ #*$%&|<> {make_random_text(4, 30)}",
        ),
        (1 << 62, "a" * 3000),
        (10, "a" * 2000 + " " * 300 + "ha " * 700),
        (11, "same line\n" * 40 + "ha " * 30),
        (12, f"{make_random_text(8, 25_000)} {shared_passage}"),
        (13, make_random_text(8, 12_000)),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 2) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``source`` and extra columns to test name collisions."""
    df = literal_table(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.withColumns(
        {"source": lit("site"), **{name: lit("extra") for name in CLASHING_NAMES}}
    )


def read_document_rows(folder: str) -> list[tuple]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")
    ]


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with the tokenizer files.", pytrace=False
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
