"""Helpers for building small synthetic corpora."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.operators.sizes import BROADCAST_LIMIT_SETTING
from tillbook.sources.tables import table_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "host",
    "kept",
    "count",
    "label",
    "size",
    "score",
    "root",
    "copies",
    "number",
    "found",
    "a.b",
)


def generate_text(seed, num_words=60):
    """Generate a text of `num_words` random words, deterministic for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
        for _ in range(num_words)
    )


def make_doc(doc_id, text, source="web", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_corpus(spark, rows):
    """Create a documents DataFrame from row dicts, or from texts that are assigned IDs starting at 0."""
    rows = [
        row if isinstance(row, dict) else make_doc(doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


def make_edge_case_rows():
    """Return rows covering nulls in each column, empty, blank and very long texts, a tie and a duplicate row."""
    return [
        make_doc(1, None),
        make_doc(2, ""),
        make_doc(3, " \t\r\n"),
        make_doc(4, generate_text(4, 60_000)),
        make_doc(5, "x" * 100_000),
        make_doc(6, generate_text(6), source=None, lang=None),
        make_doc(7, generate_text(7)),
        make_doc(7, generate_text(7)),
        make_doc(8, generate_text(7)),
        make_doc(None, generate_text(9)),
        make_doc(10, "naïve Straße 🎁 İ\x1c日本語"),
    ]


def make_edge_case_corpus(spark):
    """Create a DataFrame of the edge-case rows, plus extra columns with conflicting names."""
    table = pa.Table.from_pylist(make_edge_case_rows(), _SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table)))
    return spark.createDataFrame(table)


def read_sample_rows(data_dir, name="documents"):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def disable_auto_broadcast(set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
