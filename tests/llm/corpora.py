"""Small corpus tables for tests. All texts, chat turns and vectors are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jetsieve.core.bounded import create_local_df
from jetsieve.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Names that collide with columns the operators add, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "score n_tokens n_words lang_pred fingerprint component_id copy_no copies shuffle_key rate weight count draw "
    "group shard batch weights variant spans position digest content bucket root first repeated_key "
    "_fields _variant _key _spans _marks _whole _source _rate _draw _count a.b `"
).split()

WORDS = [
    "".join(syllables)
    for syllables in product("ka lo mi ne su ra te vo di bé".split(), repeat=3)
]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate low-quality text: uppercase words ending in ``!!`` for odd seeds, words ending in ``$$$`` otherwise."""
    return " ".join(
        f"{word.upper()}!!" if seed % 2 else f"{word}$$$"
        for word in generate_text(seed, n_words).split()
    )


def make_document(doc_id, text, lang="xx", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


PASSAGE = generate_text(1000, 60)

EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c "),
    make_document(4, "one", None, None),
    make_document(5, "Two  WORDS"),
    make_document(6, "two words"),
    make_document(
        7,
        "ÉCOLE İstanbul no break wide　space 日本語のテキスト 🙂 nul\x00byte \x1c\x85 <|endoftext|> it's",
    ),
    make_document(8, "12345 !!! ???"),
    make_document(9, f"{generate_text(9, 20)}\n\n{PASSAGE}\t{generate_text(10, 5)}\n"),
    make_document(10, f"  {PASSAGE} {generate_text(11, 30)}"),
    make_document(10, f"  {PASSAGE} {generate_text(11, 30)}"),
    make_document(11, generate_text(12, 40), source="books"),
    make_document(11, f"{generate_text(13, 20)} {PASSAGE}", source="books"),
    make_document(None, f"{PASSAGE} {generate_text(14, 20)}"),
    make_document(None, None, None, None),
    make_document(-(2**63), generate_text(15, 13)),
    make_document(2**63 - 1, generate_text(15, 13)),
    make_document(12, "again " * 100),
    make_document(13, "again " * 50),
    make_document(14, f"{generate_text(16, 60_000)} {PASSAGE}"),
    make_document(15, "ab" * 10_000),
]

EDGE_CASE_TURNS = [
    (1, 0, "user", "hi"),
    (2, 0, "user", "hi"),
    (2, 1, "assistant", "hello"),
    (3, 10, "user", "hi"),
    (3, 20, "assistant", "hello"),
    (3, 20, "assistant", "hello"),
    (3, None, "user", "bye"),
    (4, 0, "user", "hi"),
    (4, 1, "assistant", "héllo 🙂"),
    (5, -7, "user", "hi"),
    (5, 2**62, "assistant", "héllo 🙂"),
    (6, 0, None, None),
    (6, 1, "assistant", ""),
    (7, 0, "assistant", "hi"),
    (8, 0, "use", "rhi"),
    (9, 0, "assistant", "hello"),
    (9, 1, "user", "hi"),
    (10, 0, "user", "same number"),
    (10, 0, "system", "long " * 200_000),
    (None, 0, "user", "nobody's"),
]

EDGE_CASE_EMBEDDINGS = [
    (1000, None, 0),
    (1001, [], 0),
    (1002, [0.0] * 16, 0),
    (1003, [0.0] * 16, 0),
    (1100, [1.0] * 15 + [None], 0),
    (1200, [1.0] * 15 + [float("nan")], 0),
    (1201, [1.0] * 15 + [float("-inf")], 0),
    (1300, [1.0] * 16, None),
    (1301, [1.0] * 16, None),
    (1302, [1.0] * 16, 0),
    (1302, [1.0] * 16, 0),
    (1303, [1.0] * 16, 0),
    (1304, [2.0] * 16, 0),
    (1305, [1.0] * 16, 1),
    (1306, [1e-30] * 16, 1),
    (-100, [1.0] * 15, 0),
    (None, [1.0] * 16, 0),
]


def generate_clustered_embeddings(
    n_rows: int, n_dimensions: int = 16, noise: float = 0.25
) -> list[tuple]:
    """Generate clusters of five vectors across two labels, with intra-cluster cosine similarity around 0.94."""
    rng = np.random.default_rng(0)
    cluster_ids = rng.permutation(n_rows) // 5
    vectors = rng.normal(size=(n_rows, n_dimensions))[cluster_ids] + noise * rng.normal(
        size=(n_rows, n_dimensions)
    )
    return list(
        zip(
            range(n_rows),
            vectors.astype(np.float32).tolist(),
            (cluster_ids % 2).tolist(),
        )
    )


def table(spark, name: str, rows) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name]).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(data_dir, **tables) -> str:
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(data_dir, name)
        )
    return str(data_dir)
