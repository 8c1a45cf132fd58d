"""Helpers for building small test corpora. All text is synthetic, including the edge cases and toxic samples."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators.reshape import create_small_dataframe
from tests.support.results import get_physical_plan

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña é".split()
INSULTS = {
    "en": ("dimwit", "nitwit", "blockhead"),
    "es": ("zoquete", "mentecato", "zopenco"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\nLeading and  trailing \r\n white space\n",
    "no\u00a0break\u2003em\u3000wide \u00a0 x\x00nul\x1funit\x85next",
    "Emoji 🙂🙂 漢字 and ÀÉ ß İ, it's 12345 they'll <|endoftext|> done.",
    "x" * 5000,
    "again " * 300,
)
# Column names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "count",
    "place",
    "partition",
    "blocks",
    "id",
    "rank",
    "a.b",
    "back`tick",
)


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def make_prose(num_words: int, seed: int) -> str:
    """Generate sentences of up to twenty words, one per line."""
    word_list = words(num_words, seed)
    return "\n".join(
        " ".join(word_list[start : start + 20]).capitalize() + "."
        for start in range(0, num_words, 20)
    )


def make_menu_text(num_words: int, seed: int) -> str:
    word_list = words(num_words, seed)
    return "\n".join(
        " | ".join(word_list[start : start + 4]) + " >>"
        for start in range(0, num_words, 4)
    )


def insert_insults(text: str, seed: int, lang: str = "en") -> str:
    rng, parts = random.Random(seed), text.split(" ")
    for _ in range(2):
        parts.insert(rng.randrange(len(parts)), rng.choice(INSULTS[lang]))
    return " ".join(parts)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with intermediate columns and the given output columns."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns))
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    names = [name.lower() for name in result.columns]
    assert len(set(names)) == len(names)
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in result.collect()
    } == {CONFLICTING_COLUMNS}


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    ), plan


def collect_sorted(df: DataFrame) -> list:
    return sorted(
        df.collect(), key=lambda row: -1 if row.doc_id is None else row.doc_id
    )
