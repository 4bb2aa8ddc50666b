"""Synthetic texts and tables for testing the corpus operators."""

import random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

from ledgerlift.schemas import LONG, STRING, build_schema

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

# Names that collide with the operators' output and internal columns.
CLASHING_COLUMNS = (
    "row blob secrets spans identity content copy document fingerprint root queue tokens ids "
    "position start end place holder signature _slice _carried _fact_salt a.b"
).split()


def random_text(seed, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from texts (IDs start at 0), (id, text) or (id, text, source)."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, None, (*rest, "web")[0], len(text or ""))
        for doc_id, text, *rest in rows
    ]
    columns = [pa.array(values) for values in zip(*records)] or [pa.nulls(0)] * len(
        DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(
        pa.table(columns, DOCUMENT_SCHEMA.names), DOCUMENT_SCHEMA
    ).coalesce(partitions)


def with_clashing_columns(df):
    """Add columns with colliding names, plus a map column, which Spark cannot hash or compare."""
    extra_columns = {name: lit(name) for name in CLASHING_COLUMNS}
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit("v"))})


def smallest_reachable(nodes, edges) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
