"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "benchmark": pa.schema(dict(item_id="int64", text="string")),
    "labels": pa.schema(dict(doc_id="int64", quality="int32", toxic="int32")),
    "pages": pa.schema(dict(page_id="int64", url="string", html="string")),
    "embeddings": pa.schema(dict(vec_id="int64", embedding=pa.list_(pa.float32()))),
}
# Names that collide with operator output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score spans kept component_id component node label weight draw marks n_words contaminated "
    "token_ids lang_pred shard slot size position host page repeats content rank vector "
    "_id _content _doc _row _place _salt odd.name"
).split()


def arrow(name, rows, clashing=False):
    """Build an Arrow table from tuples in schema order, filling missing columns with nulls."""
    schema = SCHEMAS[name]
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for column in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            column, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return arrow_table


def table(spark, name, rows, clashing=True):
    """Build a DataFrame from the rows, appending ``CONFLICTING_COLUMNS`` by default."""
    return spark.createDataFrame(arrow(name, rows, clashing))


def write_corpus(output_dir, **tables):
    """Write every table (empty by default) with conflicting columns and return the directory."""
    for name in SCHEMAS:
        pq.write_table(
            arrow(name, tables.get(name, []), True), Path(output_dir, f"{name}.parquet")
        )
    return str(output_dir)


def words(seed, count):
    """Generate seeded random words that are effectively unique to each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def generate_text(seed, count):
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(seed, count))


def sort_rows(rows):
    """Sort rows into a deterministic, null-safe order for comparison."""
    return sorted(rows, key=repr)
