"""Helpers for iterative graph algorithms: pre-partitioned links and periodic checkpoints to truncate lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyrank.operators.joins import Salting
from tallyrank.scratch import checkpoint
from tallyrank.settings import HOT_KEY_ROWS

STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class PartitionedLinks:
    """Links from ``source`` to ``target``, pre-partitioned so that joins only shuffle the vertex values."""

    links: DataFrame
    salting: Salting

    def sources(self) -> DataFrame:
        """Return the distinct source vertices as ``vertex``."""
        return self.links.select("source").distinct().toDF("vertex")

    def join(self, vertex_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join the links to ``vertex_values`` on ``source = vertex``."""
        source_values = self.salting.replicate(
            vertex_values.withColumnRenamed("vertex", "source")
        )
        return self.links.join(source_values.hint("merge"), self.salting.keys, how)


@contextmanager
def placed(links: DataFrame, most_per_source: int) -> Iterator[PartitionedLinks]:
    """Repartition, sort and cache ``links`` across iterations. Results must be materialized before the context exits.

    ``most_per_source`` is an upper bound on links per source. Above the hot key threshold, skewed sources are salted.
    """
    salting = Salting(("source",))
    if most_per_source > HOT_KEY_ROWS.of(links.sparkSession):
        links = checkpoint(links)
        salting = Salting.from_counts(links.groupBy("source").count(), ["source"])
    cached = (
        salting.scatter(links)
        .repartition(*salting.keys)
        .sortWithinPartitions(*salting.keys)
        .persist()
    )
    try:
        # The planner only sees a cache's partitioning after the cache is materialized.
        cached.count()
        yield PartitionedLinks(cached, salting)
    finally:
        cached.unpersist()


def iterate(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, n_steps: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing periodically. The caller must materialize the final result."""
    for i in range(n_steps):
        state = step(
            checkpoint(state) if i and i % STEPS_PER_CHECKPOINT == 0 else state
        )
    return state
