"""Synthetic documents for testing the corpus operators."""

import os
import random
import re
import string
import zlib
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row start end length offset ids piece fingerprint component_id leader words n_words "
    "n_tokens score predicted features spans kind position quality held_out _salt _rank"
).split()

# Synthetic edge cases: null or blank text, Unicode, special tokens, and null or duplicate IDs.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n\r\x0b\x0c "),
    (-2, "One"),
    (-1, "İSTANBUL ΟΔΟΣ Straße é  no break 😀😀 中文 nul\x00byte"),
    (1 << 62, "it's <|endoftext|> they'll  say\n\n  12345 <|startoftext|>!"),
    (None, "a row that has no id at all"),
    (None, "another row that lacks an id"),
    (-9, "this row comes twice over"),
    (-9, "this row comes twice over"),
    (-9, "and its id is used once more"),
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns to test for name collisions."""
    docs_df = create_df(spark, list(rows), "doc_id bigint, text string")
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo ze pu"
) -> str:
    """Generate random words of one to four syllables, separated by spaces."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


def get_fold(doc_id: int | None) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def encode_text(file: str, text: str | None) -> list[int]:
    """Encode the whole text in one tokenizer call and return its token IDs."""
    return _tokenizer(file).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
