"""Small test corpora and shared helpers. All text is synthetic, including the deliberately corrupted samples."""

import os
import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Mixed CASE, it's ÉTÉ  and\ttabs.\n\nNew line ",
    "no break   wide　 漢字 😀 é ΟΔΟΣ. \x00 \x1f",
    "x" * 3000,
    "<|endoftext|> 12 345 #1 a|b",
)
SYLLABLES = {
    "en": "th an er on re ing ed ly st".split(),
    "de": "sch ein ung ver ach keit ö ü pf".split(),
}


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("extra")))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate text in a synthetic language with Zipf-like word frequencies."""
    vocabulary_rng = random.Random(lang)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocabulary_rng.choices(SYLLABLES[lang], k=min(1 + rank // 12, 4)))
        for rank in range(400)
    ]
    words = text_rng.choices(
        vocabulary,
        cum_weights=list(accumulate(1 / rank for rank in range(4, 404))),
        k=num_words,
    )
    return "".join(
        word + text_rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    words, rng = words_of(text), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"changed{seed}"
    return " ".join(words)


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text degraded by symbol noise, all caps or word repetition, depending on the seed."""
    words = words_of(generate_prose(seed, num_words))
    variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        sorted(words[:4] * (num_words // 4)),
    )
    return " ".join(variants[seed % 3])


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum ID in its connected component by comparing all pairs of row indices."""
    degrees = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if None not in (ids[i], ids[j]) and is_linked(i, j):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            merged = components[i] | components[j]
            for row in merged if components[i] is not components[j] else ():
                components[row] = merged
    return [
        (degree, min(ids[row] for row in component))
        for degree, component in zip(degrees, components)
    ]


def sample_dir(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return pa.table(connection.sql(sql))
