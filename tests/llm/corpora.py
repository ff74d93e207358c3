"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

TEXT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One two  three\nfour",
    "no break wide\u0085next \x1c \x00 words",
    "ÉCOLE école İstanbul ß 東京 🙂🙂 é",
    "x" * 100_000,
    "\n\nsame line\nsame line\n\nsame line\r\n",
    "again " * 300,
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate words of one to five syllables, so that even short n-grams rarely repeat by chance."""
    syllables = [
        "ba",
        "de",
        "fi",
        "go",
        "hu",
        "ka",
        "lé",
        "mi",
        "no",
        "pu",
        "ra",
        "sö",
        "vi",
        "wa",
        "zen",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(random_words(rng, rng.randint(5, 15))).capitalize() + "."
        for _ in range(num_sentences)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def apply_random_edits(
    rng: random.Random,
    words: list[str],
    num_edits: int,
    replacements: list[str] | None = None,
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = (
            rng.choice(replacements) if replacements else f"edit{rng.getrandbits(40)}"
        )
    return edited


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, enumerate(texts), TEXT_SCHEMA)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column whose name needs escaping, plus one for each of ``names``. Each column's value is its own name."""
    return df.withColumns({name: F.lit(name) for name in ("a.b `c`", *names)})


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
