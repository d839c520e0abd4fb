"""Join helpers for very large tables and skewed keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import enable_skew_join_optimization
from hirelake.sources.scratch import checkpoint, materialize_with_count

# Keys are broadcast as 8-byte hashes, so this limits the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 5_000_000


@dataclass(frozen=True)
class Lookup:
    """A materialized batch of ``rows`` to look up by ``key`` in a large table."""

    rows: DataFrame
    count: int
    key: str

    def mentioned(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the batch's keys. Hash collisions may produce false positives.

        Up to ``MAX_BROADCAST_KEYS`` keys are broadcast. Larger batches use a shuffle join, which
        still avoids shuffling ``table`` if it is bucketed by the join key.
        """
        if self.count > MAX_BROADCAST_KEYS:
            lookup_keys = self.rows.select(F.col(self.key).alias("wanted"))
            return table.join(
                lookup_keys, F.col(self.key) == F.col("wanted"), "left_semi"
            )
        lookup_keys = F.broadcast(
            self.rows.select(F.xxhash64(self.key).alias("wanted"))
        )
        return table.join(
            lookup_keys, F.xxhash64(self.key) == F.col("wanted"), "left_semi"
        )


def prepare_lookup(batch: DataFrame, key: str) -> Lookup:
    """Checkpoint and count a batch for lookups by ``key``."""
    return Lookup(*materialize_with_count(checkpoint, batch), key)


def join_totals(rows: DataFrame, totals: DataFrame, on: str | list[str]) -> DataFrame:
    """Left join per-key aggregates onto ``rows``, with nulls for unmatched keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. The aggregate would reuse its existing partitioning, so it is rebalanced first.
    """
    enable_skew_join_optimization(rows.sparkSession)
    return rows.join(totals.hint("rebalance"), on, "left")
