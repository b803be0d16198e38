"""Small synthetic tables and texts for testing the training-data operators."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha ing".split(),
    "bb": "sch ung keit ein ü ch ver zu pf ß tz".split(),
    "cc": "eau ou é è oi aux ment que ç ai ier".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 !?",
    "it's  two   spaces ,\n\nthey'll\r\nsay. ",
    "Ünïcode É   a  b é ΟΔΟΣ İ 漢字かな 🙂🦜 \x00 \x1c \x85 ▁ ▁▁x",
    "before<|endoftext|>after <s> </s> <unk> <0x41>",
    " " * 70 + "x" + "=" * 300,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate synthetic words, grouped into sentences and lines."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 2, 3])))
        parts.append(
            word + (".\n" if position % 45 == 0 else ". " if position % 9 == 0 else " ")
        )
    return "".join(parts).rstrip(". \n") + "."


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with every edge-case text, a very long text, an exact duplicate, and shared, null and extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(0, 30_000)),
        (21, generate_text(1, 50)),
        (21, generate_text(1, 50)),
        (21, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (-(2**63), generate_text(4, 50)),
        (2**63 - 1, generate_text(5, 50)),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in [*names.split(), "dotted.name"]}
    )


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()
