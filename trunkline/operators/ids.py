"""Look up a batch's ids in a much larger table without a full scan.

Ids increase over time, so a batch contains a few clusters of them: the newest ids and some late arrivals.
Expressing those clusters as range predicates lets a scan skip the files and row groups in between.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.operators.frames import look_up
from trunkline.workspace import MAX_BROADCAST_ROWS

MAX_RANGES = 32


@dataclass(frozen=True)
class Ids:
    """The distinct ``values`` of an id ``column``, its non-null row ``count``, and ``ranges`` covering the ids."""

    column: str
    values: DataFrame
    count: int
    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, batch: DataFrame, column: str) -> "Ids":
        """Build the id set from ``batch``, which must be cheap to read."""
        ids = batch.select(column).dropna()
        count, min_id, max_id = ids.agg(
            F.count("*"), F.min(column), F.max(column)
        ).first()
        if not count:
            return cls(column, ids, 0, [])
        bucket = F.expr(f"{column} div {(max_id - min_id) // MAX_RANGES + 1}")
        ranges = ids.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
        return cls(
            column,
            ids.distinct(),
            count,
            sorted((low, high) for _, low, high in ranges),
        )

    def overlap(self, min_id: int, max_id: int) -> bool:
        """Return whether any id range overlaps the inclusive range from ``min_id`` to ``max_id``."""
        return any(low <= max_id and min_id <= high for low, high in self.ranges)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these ids without a shuffle, or only to their ranges if too many to broadcast."""
        range_predicate = " OR ".join(
            f"{self.column} >= {low} AND {self.column} <= {high}"
            for low, high in self.ranges
        )
        candidates = rows.filter(range_predicate or "false")
        if self.count > MAX_BROADCAST_ROWS:
            return candidates
        return candidates.join(
            F.broadcast(self.values), self.column, "left_semi"
        ).select(rows.columns)

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to exactly these ids."""
        candidates = self.narrow(rows)
        return (
            look_up(candidates, self.values, [self.column], "left_semi")
            if self.count > MAX_BROADCAST_ROWS
            else candidates
        )
