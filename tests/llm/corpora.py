"""Small test corpora and DataFrame helpers. All texts are synthetic."""

import random
from datetime import datetime

import pyarrow.parquet as pq

# Passthrough columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "digest",
    "address",
    "block",
    "spans",
    "size",
    "place",
    "host",
    "a.b",
)
NESTED_TYPE = "map<string, array<timestamp>>"
NESTED = {"seen": [datetime(2024, 7, 1, 12), None]}


def generate_text(seed, n_words, vocab_size=5000):
    """Generate deterministic, space-separated random words from a seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with the passthrough columns added, coalesced to three partitions."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    full_rows = [(*row, *CONFLICTING_COLUMNS, NESTED) for row in rows]
    return spark.createDataFrame(
        full_rows, f"{schema}, {extra_schema}, nested {NESTED_TYPE}"
    ).coalesce(3)


def collect(df, *columns):
    """Assert that the passthrough columns are unchanged and return ``columns`` as sorted tuples."""
    rows = df.collect()
    assert all(
        row[name] == name and row.nested == NESTED
        for row in rows
        for name in CONFLICTING_COLUMNS
    )
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows):
    """Sort rows that may contain nulls."""
    return sorted(rows, key=repr)


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def build_edge_case_documents():
    """Return null and duplicate ids, duplicate rows, and empty, blank, long and non-ASCII texts."""
    shared_text = generate_text("shared", 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One Two"),
        (5, "one\ttwo\n"),
        (6, "É é \x00 😀 İ"),
        (7, "é é \x00 😀 İ"),
        (8, generate_text("twice", 100)),
        (8, generate_text("twice", 100)),
        (9, generate_text("first", 90)),
        (9, generate_text("second", 90)),
        (None, f"{generate_text('nameless', 5)} {shared_text}"),
        (None, generate_text("alone", 50)),
        (None, None),
        (-(2**62), f"{shared_text}\n{generate_text('tail', 10)}"),
        (
            2**62,
            f"{generate_text('long', 30_000)} {shared_text} {generate_text('longer', 30_000)}",
        ),
    ]
