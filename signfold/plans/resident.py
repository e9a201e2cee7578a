"""Large pre-partitioned tables that can be joined to small ones repeatedly without reshuffling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from signfold.plans.combine import union_all
from signfold.plans.limits import resident_parts
from signfold.plans.packed import PART, gather
from signfold.plans.scratch import materialize_bucketed
from signfold.plans.skew import HotKeys, salt_count, compute_salt

_SALT_COLUMN = "_home_lane"


@dataclass(frozen=True)
class PrepartitionedTable:
    """A table partitioned by vertex id, so that a join on that key shuffles only the other side.

    Attributes:
        rows: The data, with an additional salt column if there are hubs.
        on: The partition key, a column of 64-bit vertex ids.
        by: Additional partition columns, such as a trial number.
        hubs: The hot vertices, whose rows are salted across multiple partitions.
    """

    rows: DataFrame
    on: str
    by: tuple[str, ...]
    hubs: HotKeys
    n_parts: int

    @classmethod
    def of(
        cls, df: DataFrame, on: str, hubs: HotKeys, by: Sequence[str] = ()
    ) -> PrepartitionedTable:
        """Partition ``df``, choosing the partition count from the size of its input tables."""
        table = cls(df, on, tuple(by), hubs, resident_parts(df))
        return replace(table, rows=table.beside(df))

    @property
    def keys(self) -> list[str]:
        """The partition columns. Grouping by these or a superset requires no shuffle."""
        return [self.on, *self.by, *([_SALT_COLUMN] if self.hubs else [])]

    def beside(self, df: DataFrame, salt_by: str | None = None) -> DataFrame:
        """Co-partition ``df`` with this table, co-locating a hub's rows with equal ``salt_by``."""
        return self.in_lanes(df, salt_by).repartition(self.n_parts, *self.keys)

    def in_lanes(self, df: DataFrame, salt_by: str | None = None) -> DataFrame:
        """Assign each row one of its vertex's salt values, if `keys` includes a salt."""
        if self.hubs and salt_by:
            return df.withColumn(_SALT_COLUMN, F.pmod(F.hash(salt_by), self._n_lanes()))
        if self.hubs:
            return df.withColumn(_SALT_COLUMN, compute_salt(df, self.on, self.hubs))
        return df

    def in_all_lanes(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row for every salt value of its vertex, if `keys` includes a salt."""
        if self.hubs:
            return lookup.withColumn(
                _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._n_lanes() - 1))
            )
        return lookup

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Drop the replicated rows and salt column added by `in_all_lanes`."""
        return (
            df.filter(F.col(_SALT_COLUMN) == 0).drop(_SALT_COLUMN) if self.hubs else df
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle ``df`` by `keys` using `gather`, for grouping within each partition."""
        return gather(df, self.keys, self.n_parts)

    def receiving(self, df: DataFrame) -> PrepartitionedTable:
        """Return a copy wrapping ``df`` shuffled by `gathered`. Call `stored` before joining it."""
        return self.holding(self.gathered(df).drop(PART))

    def holding(self, df: DataFrame) -> PrepartitionedTable:
        """Wrap ``df``, which must include `keys`, with the same partitioning metadata."""
        return replace(self, rows=df)

    def stored(self) -> PrepartitionedTable:
        """Materialize the rows as a bucketed table, preserving their partitioning."""
        return self.holding(materialize_bucketed(self.rows, self.n_parts, self.keys))

    def stored_counted(self) -> tuple[PrepartitionedTable, int]:
        """Materialize as in `stored` and count the rows in the same pass."""
        observation = Observation()
        materialized = self.holding(
            self.rows.observe(observation, F.count("*").alias("n"))
        ).stored()
        return materialized, observation.get["n"]

    def visiting(self, lookup: DataFrame) -> DataFrame:
        """Replicate ``lookup`` across salt values and co-partition it with this table."""
        return self.in_all_lanes(lookup).repartition(self.n_parts, *self.keys)

    def meet(self, partitioned_lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join the output of `visiting`. A shuffle hash join avoids sorting the large side."""
        return self.rows.join(partitioned_lookup.hint("shuffle_hash"), self.keys, how)

    def join(self, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join a lookup table that has few rows per vertex."""
        return self.meet(self.visiting(lookup), how).drop(_SALT_COLUMN)

    def combined(
        self, tables: Sequence[DataFrame], by: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Union co-partitioned tables and aggregate by `keys` and ``by`` without a shuffle."""
        # Materialized columns are qualified by table name, which hides co-partitioning from a union.
        renames = {key: f"{key}_in_union" for key in self.keys}
        unioned = union_all(table.withColumnsRenamed(renames) for table in tables)
        aggregated = unioned.groupBy(*renames.values(), *by).agg(*aggregates)
        return aggregated.withColumnsRenamed(
            {alias: key for key, alias in renames.items()}
        )

    def _n_lanes(self) -> Column:
        return salt_count(F.col(self.on), self.hubs)
