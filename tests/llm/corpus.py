"""Small test corpora. All texts are synthetic, including the toxic and low-quality ones."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import create_local_dataframe

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score key label draw size fingerprint root component_id count token tokens step row read found words start "
    "length ids offset partition licenses family sentences tree counts n_tokens n_bytes host path rule verdict digest"
).split()

INSULTS = ("nincompoop", "dunderhead", "blockhead", "numbskull")
_SYLLABLES = "ta re mi so la ken dor fi an el is ur é ön".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a single-line sentence of synthetic words."""
    return (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def random_article(rng: random.Random) -> str:
    """Generate a few lines of synthetic prose."""
    return "\n".join(
        random_sentence(rng, rng.randint(15, 40)) for _ in range(rng.randint(2, 5))
    )


def random_toxic_article(rng: random.Random) -> str:
    """Generate an article with insults inserted at random positions."""
    words = random_article(rng).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def random_junk_line(rng: random.Random) -> str:
    """Generate a low-quality line: all-caps text, a navigation menu or a single repeated word."""
    words = random_sentence(rng, rng.randint(15, 30)).split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * len(words))]
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short and very long texts, plus null IDs, duplicate IDs and duplicate rows."""
    rng = random.Random(7)
    duplicate_row = (8, random_article(rng))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (
            5,
            "ÉCOLE École école\N{NO-BREAK SPACE}x \0 \N{GRINNING FACE} it's 3.14,a_b  \n\n end\r\n",
        ),
        (6, random_sentence(rng, 60_000)),
        (7, "x" * 70_000),
        duplicate_row,
        duplicate_row,
        (9, random_article(rng)),
        (9, random_article(rng)),
        (None, random_article(rng)),
        (-(2**63), "\n".join(["Same line."] * 2_000)),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def split_words(text: str | None, pattern: str = r"[^ \t-\r]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))
