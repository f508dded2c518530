"""Small test corpora. All languages, texts and vectors, valid or malformed, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "ka": ("ka", "to", "mi", "ru", "shi", "no", "yu"),
    "ol": ("ol", "ber", "gst", "ün", "sch", "eit", "wa"),
    "ré": ("ré", "eau", "qui", "ço", "oux", "ment", "lè"),
    "жи": ("жи", "ло", "ств", "ра", "ной", "ка", "ше"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "1234 ?!... 🌊",
    "x",
    "Two words",
    "no break    　\nspace\u0085     end  ",
    "it's we'll 'S don''t 'tis 3.14 a1b2 __init__ \x00\x1c\x1f \x7f",
    "a<|endoftext|>b <|endoftext|>\n<|endoftext|><|endoftext| <|endoftext",
    "港町の朝。İstanbul ẞ ÉLAN é ٣٤ 👩‍👩‍👧",
    "windows\r\nline ends\r\n\r\n  indented   text ",
    "a" * 5000,
]

# The operators' intermediate and output column names, plus some names that need quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "id",
        "text_hash",
        "lines",
        "keep",
        "n_lines",
        "n_dropped",
        "_first",
        "verdict",
    ),
    *(
        "blank",
        "score",
        "key_0",
        "probability",
        "sampled",
        "n_tokens",
        "size",
        "rank",
        "place",
    ),
    *("key", "run", "file", "count", "Shard", "a.b", "two words"),
)

_DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def generate_text(
    rng: random.Random, num_words: int, syllables: tuple[str, ...] = SYLLABLES["ka"]
) -> str:
    """Generate random words of one to four syllables, twelve words per line."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "ka", source="web"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_corpus() -> list[tuple]:
    """Build a corpus skewed toward one source.

    Includes exact and near duplicates, a boilerplate footer, edge-case texts and a very long text.
    """
    rng = random.Random(1)
    footer = "\nAll rights reserved by the made-up press."
    rows = []
    for lang in rng.choices(list(SYLLABLES), [5, 2, 2, 1], k=240):
        text = generate_text(rng, rng.randint(20, 160), SYLLABLES[lang]) + footer * (
            rng.random() < 0.3
        )
        rows.append((text, lang))
    rows += [(text.replace("\n", " ") + " And more", lang) for text, lang in rows[:20]]
    rows += [rows[0]] * 5
    rows += [(text, rng.choice([None, "ka"])) for text in EDGE_CASE_TEXTS * 2]
    rows.append((generate_text(rng, 60_000), "ka"))
    ids = rng.sample(range(-50, 2000), len(rows))
    sources = rng.choices(["web", "books", "news", None], [6, 2, 2, 1], k=len(rows))
    return [
        make_document(doc_id, *row, source)
        for doc_id, row, source in zip(ids, rows, sources)
    ]


def vectors(count: int = 400, dim: int = 12) -> list[tuple]:
    """Generate random vectors, a third identical and a few invalid (zero, null or non-finite)."""
    matrix = np.random.default_rng(2).normal(size=(count, dim)).astype(np.float32)
    matrix[::3] = matrix[0]
    rows = matrix.tolist()
    padding = [0.5] * (dim - 1)
    rows[100], rows[101], rows[200] = [0.0] * dim, [0.0] * dim, None
    rows[300:304] = (
        [invalid_value, *padding] for invalid_value in (None, np.nan, np.inf, -np.inf)
    )
    return list(enumerate(rows))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, _DOCUMENTS))


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, _EMBEDDINGS)).toDF(
        "id", "vector"
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit(name).alias(name) for name in CLASHING_COLUMNS if name not in docs.columns
    )
    return docs.select("*", *extra_columns)


def write_corpus(
    folder: Path, document_rows: list[tuple], vector_rows: list[tuple]
) -> str:
    pq.write_table(
        _to_arrow_table(document_rows, _DOCUMENTS), folder / "documents.parquet"
    )
    pq.write_table(
        _to_arrow_table(vector_rows, _EMBEDDINGS), folder / "embeddings.parquet"
    )
    return str(folder)


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
