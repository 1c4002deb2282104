"""Small test corpora. All texts, pages and credentials here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripleloom.operators.relational import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing".split(),
    "de": "sch ein ung ch keit ge ü ä ß lich ver tz".split(),
    "fr": "eau que è é ou oi ment ç ier aux elle pa".split(),
}

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """row key kept score id size digest component rate copies cell word word_no possible start offset ids
    payload n_tokens topic group fences document count label rank sequence_id block spans found_0 original""".split()


def random_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate texts and rows."""
    rng = random.Random(1)
    base_rows = [
        (doc_id, random_text(rng, 70, lang), lang, f"source{doc_id % 2}")
        for doc_id, lang in enumerate([*SYLLABLES] * 8)
    ]
    return [
        *base_rows,
        base_rows[3],
        (100, base_rows[0][1], "en", "source0"),
        (101, base_rows[0][1].upper().replace(" ", "\t"), "en", "source1"),
        (102, base_rows[1][1] + " noch", "de", None),
        (103, None, "en", "source0"),
        (104, "", None, None),
        (105, " \t\r\n\x0b\x0c", "fr", "source1"),
        (106, "12 + 34 = ½", "fr", "source1"),
        (107, "Wort", "de", "source0"),
        (
            108,
            "É é 😀\x00 it's <|endoftext|> é\x1c ΟΔΟΣ İ.\n a\n a\n\n\nµ, ÿ!",
            None,
            "source0",
        ),
        (-(2**63), random_text(rng, 150_000), "en", "source1"),
        (None, random_text(rng, 60, "fr"), "fr", "source0"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))


def documents_from_texts(spark: SparkSession, texts) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def write_table(path: Path, rows, schema: str) -> None:
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow_schema = pa.schema(
        [
            (name, arrow_types[sql_type])
            for name, sql_type in map(str.split, schema.split(","))
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write_corpus(output_dir: Path, docs=(), labels=(), pages=()) -> str:
    write_table(output_dir / "documents.parquet", docs, DOCUMENTS_SCHEMA)
    write_table(output_dir / "labels.parquet", labels, "doc_id bigint, quality int")
    write_table(output_dir / "pages.parquet", pages, PAGES_SCHEMA)
    return str(output_dir)
