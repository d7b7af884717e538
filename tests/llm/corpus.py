"""Test data and helpers for the corpus tests. All texts, including the edge cases, are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "two words",
    "It's they'RE  we've 'll ''s don't\n\n  end ",
    "naïve café, 東京 ١٢٣ Ⅷ 🙂🙂 é  x  y\u0085z \x1c\x00",
    "before <|endoftext|> after<|endoftext|><|endoftext|>'s <|endof",
    "▁literal ▁▁ boundary <s> </s> <0x41>",
    "a" * 3001 + " " * 70 + "=" * 500,
    "repeated row",
    "repeated row",
]

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sha", "ti", "vo", "dä", "pe", "zu", "go"]


def prose(rng: random.Random, words: int) -> str:
    """Generate sentences of random pseudo-words."""
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


LONG_TEXT = prose(random.Random(0), 200_000)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "a.b")})


def tokenizer_path(file_name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))


def reference_token_ids(
    texts, tokenizer_file: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
