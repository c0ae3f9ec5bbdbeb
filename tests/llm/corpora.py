"""Small synthetic corpora and shared test helpers."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that requires backtick quoting.
CONFLICTING_COLUMNS = (
    "doc row row_no start end length count label weight place found lines line digest node signature "
    "segment slot ids score first dropped spans words `odd.name`"
).split()


def generate_text(seed, n_words, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


LONG_TEXT = generate_text("long", 60_000)

# Covers null, empty, very long and duplicate texts, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "one"),
    (5, generate_text(1, 80)),
    (5, generate_text(1, 80)),
    (6, generate_text(1, 80)),
    (7, generate_text(2, 50)),
    (7, generate_text(3, 50)),
    (None, generate_text(4, 40)),
    (None, None),
    (-(2**63), "12 345 \N{EM DASH} 6"),
    (2**63 - 1, "Ünï çödé 中文 \N{GRINNING FACE} <|endoftext|> it's\r\nover\x00"),
    (8, LONG_TEXT),
]


def make_corpus_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` appended."""
    return spark.createDataFrame(rows, schema).select(
        "*", *(F.lit(name).alias(name.strip("`")) for name in CONFLICTING_COLUMNS)
    )


def read_table_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def normalize_rows(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def assert_extra_columns_preserved(result_df, input_df):
    assert result_df.columns == input_df.columns
    assert result_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]
