"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"
ITEM_SCHEMA = "item_id long, text string"

SYLLABLES = {
    "aa": "ka ki ku ra ri ru na ni ma mo to shi".split(),
    "bb": "sch ung ein lich ver ge be heit ö ü ß st".split(),
    "cc": "жи ло ва ст ри ко на ще ду мы пе зо".split(),
}
# Column names that operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = """row row_key fields fingerprint group_id component_id item size rank count mask shard slot place lane
    leaks found text_key language lang_pred score languages origin draw tokens epoch turn weight blocks distance kept
    own stratum x0 n_words host path rule verdict soft_hits secrets payload sha1 original _run _row a.b c`d""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, separated by spaces or newlines."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing fields with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS),
        expr("map(1, 2) as extras"),
    )


def edge_case_documents() -> list[tuple]:
    """Return regular documents followed by edge cases.

    These cover nulls in each column, texts without words, a very long text, and duplicate texts, IDs and rows.
    """
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 60, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    return rows + [
        (None, generate_text(rng, 50), "aa", "s0"),
        (None, None, None, None),
        (100, None, "aa", "s0"),
        (101, "", "aa", "s0"),
        (102, " \t\r\n", "bb", "s1"),
        (103, generate_text(rng, 50), None, "s1"),
        (104, generate_text(rng, 50), "aa", None),
        (105, generate_text(rng, 70_000), "aa", "s2"),
        (106, "Ka", "aa", "s2"),
        (107, "12 34 \x00 😀 ?!", "aa", "s2"),
        (-5, rows[1][1], "bb", "s2"),
        (3, generate_text(rng, 50), "aa", "s0"),
        rows[0],
        rows[0],
    ]
