"""Small shared test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shopmood.sources.storage import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block digest found host id ids kept key place prefix rank row run score set_id shard size start".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " padded  twice \n",
    "no\xa0break\u3000space \u2028 next\x85line",
    "It's 12.5%, isn't it?!\r\n\r\n\tYes...  ",
    "e\u0301 É İ ΟΔΟΣ ß 漢字 😀 ▁ \x00 \ufffd",
    "spelled <|endoftext|> out <s>",
    "x" * 3000,
]


def generate_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si tu vo wé zä".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in random_words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of IDs and texts, plus columns whose names collide with the operators' own."""
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-7, generate_text(1, 30_000)),
        (50, "said twice"),
        (50, "said twice"),
        (None, "nameless"),
    ]


def run_reference_sql(folder: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection.sql(sql).to_arrow_table()


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    path: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
