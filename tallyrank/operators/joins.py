"""Skew-resistant joins between a large fact table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyrank.scratch import Materializer, checkpoint, materialize_with_metrics
from tallyrank.settings import BROADCAST_BYTES, HOT_KEY_ROWS

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Salting:
    """Splits each hot join key into salt buckets to distribute its rows across tasks."""

    on: tuple[str, ...]
    hot_keys: DataFrame | None = None

    @classmethod
    def from_counts(cls, key_counts: DataFrame, on: Sequence[str]) -> Salting:
        """Detect hot keys from a DataFrame with the ``on`` columns and a row ``count`` per key."""
        bucket_size = HOT_KEY_ROWS.of(key_counts.sparkSession)
        hot_keys = (
            key_counts.where(f"count > {bucket_size}")
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
        )
        buckets = hot_keys.select(
            F.struct(*on).alias("_key"),
            F.expr(f"ceil(count / {bucket_size}) AS _slices"),
        )
        buckets, metrics = materialize_with_metrics(buckets, n_keys="count(*)")
        return cls(tuple(on), buckets if metrics["n_keys"] else None)

    @property
    def keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return list(self.on) if self.hot_keys is None else [*self.on, "_salt"]

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Salt each row by hashing its values and partition ID, so that task retries assign the same salt."""
        if self.hot_keys is None:
            return facts
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), "_slices")
        return self._with_slices(facts).select(*facts.columns, salt.alias("_salt"))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        if self.hot_keys is None:
            return table
        return self._with_slices(table).select(
            *table.columns, F.expr("explode(sequence(0L, _slices - 1)) AS _salt")
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_key", F.struct(*self.on))
        return keyed.join(F.broadcast(self.hot_keys), "_key", "left").fillna(
            {"_slices": 1}
        )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join with hot keys salted. ``key_counts`` has an upper bound on each key's ``count`` in ``facts``."""
    salting = Salting.from_counts(key_counts, on)
    return (
        salting.scatter(facts)
        .join(salting.replicate(table).hint("merge"), salting.keys, how)
        .drop("_salt")
    )


def _size_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates the in-row size of ``expr`` in bytes."""
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{prefix}`{f.name}`", f.dataType)
                    for f in data_type.fields
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_sql("item", data_type.elementType)
        if "item" not in element_size:
            return f"24L + coalesce(array_size({expr}), 0) * ({element_size})"
        return f"coalesce(aggregate({expr}, 24L, (bytes, item) -> bytes + {element_size}), 8L)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    return "8L"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size metrics. Joins broadcast it if it is small and salt hot keys otherwise."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    measured: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, materializer: Materializer = checkpoint, **aggregates: str
    ) -> Lookup:
        """Materialize ``df`` and measure its size. Results of extra SQL ``aggregates`` are stored in ``measured``."""
        size_sql = f"coalesce(sum({_size_sql('', df.schema)}), 0)"
        rows, metrics = materialize_with_metrics(
            df, materializer, _rows="count(*)", _bytes=size_sql, **aggregates
        )
        return cls(rows, metrics.pop("_rows"), metrics.pop("_bytes"), metrics)

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.n_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The rows, with a broadcast hint if the table is small. Use only for joins that cannot have hot keys."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def bounding(self, df: DataFrame) -> Lookup:
        """Wrap ``df`` with this lookup's size metrics. It must be no larger, e.g. a filter or projection of it."""
        return replace(self, rows=df)

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Return the equivalent of ``facts.join(rows, on, how)`` for an inner or left join.

        A shuffle join needs to know the hot keys. ``key_counts`` can supply the ``on`` columns and an upper
        bound on each key's ``count``. Otherwise ``facts`` is checkpointed before counting to avoid recomputation.
        """
        if self.is_small:
            return facts.join(self.join_side, list(on), how)
        if key_counts is None:
            return self.join_to_stored(checkpoint(facts), on, how)
        return salted_join(facts, self.rows, on, key_counts, how)

    def join_to_stored(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Apply `join_to` to already materialized ``facts``, where counting keys only costs a scan."""
        return self.join_to(
            facts, on, how, None if self.is_small else facts.groupBy(*on).count()
        )
