"""Declarative filter, group, count and sort queries, the most common kind on incident records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    desc,
    inline,
    lit,
    struct,
    when,
)

from blotter.functions.text import ColumnOrName, as_column
from blotter.operators.typed import with_columns_once, has_date_columns
from blotter.workspace import checkpoint


@dataclass(frozen=True, eq=False)
class Tally:
    """Specification of a grouped row count, independent of the input DataFrame.

    Null is treated as a regular key, duplicate rows are all counted, and keys without rows are
    omitted. Counts are partially aggregated before the shuffle, so key skew adds no cost.

    Attributes:
        keys: Output name and expression of each key, in output order. ``count`` follows them.
        where: Filter on the input rows.
        having: Filter on the output columns.
        order: Sort order, in terms of the output columns.
        limit: Maximum number of rows to return, even if there are ties.
        precount: All the input columns used, if they have low cardinality but are expensive to
            parse. Rows are pre-aggregated by these columns so each value is parsed only once.
        months: A predicate on ``year`` and ``month`` implied by ``where``. Enables partition
            pruning on tables partitioned by month.
    """

    keys: Mapping[str, ColumnOrName]
    where: Column | None = None
    having: Column | None = None
    order: Sequence[ColumnOrName] = ()
    limit: int | None = None
    precount: Sequence[str] = ()
    months: Column | None = None

    @classmethod
    def by(cls, *columns: str, **clauses: Any) -> Self:
        """Create a spec that groups by existing columns and keeps their names."""
        return cls({column: column for column in columns}, **clauses)

    def over(self, records: DataFrame) -> DataFrame:
        """Apply the spec to ``records`` and return the counts as a lazy DataFrame."""
        if self.months is not None and has_date_columns(records):
            records = records.filter(self.months)
        condition = lit(True) if self.where is None else self.where
        if not self.precount:
            return self.arrange(
                records.filter(condition).groupBy(*self.key_columns()).count()
            )
        preaggregated = with_columns_once(
            records.groupBy(*self.precount).count(), _chosen=condition
        )
        grouped = preaggregated.filter("_chosen").groupBy(*self.key_columns())
        return self.arrange(grouped.agg(F.sum("count").alias("count")))

    def key_columns(self) -> list[Column]:
        """Return the key expressions aliased to their output names."""
        return [as_column(key).alias(name) for name, key in self.keys.items()]

    def arrange(self, counts: DataFrame) -> DataFrame:
        """Apply ``having``, ``order`` and ``limit`` to aggregated counts."""
        if self.having is not None:
            counts = counts.filter(self.having)
        if self.order:
            counts = counts.orderBy(*self.order)
        return counts if self.limit is None else counts.limit(self.limit)


def largest_first(*tie_breakers: str) -> list[Column]:
    """Order by ``count`` descending, then by ``tie_breakers`` (nulls last) for determinism."""
    return [desc("count"), *map(asc_nulls_last, tie_breakers)]


def smallest_first(*tie_breakers: str) -> list[Column]:
    """Order by ``count`` ascending, then by ``tie_breakers`` (nulls last) for determinism."""
    return [asc("count"), *map(asc_nulls_last, tie_breakers)]


def top_groups_spec(key: str, k: int | None = None) -> Tally:
    """Build a spec that counts rows per ``key``, largest first, limited to ``k`` if given."""
    return Tally.by(key, order=largest_first(key), limit=k)


def run_counts_in_one_pass(
    records: DataFrame, specs: Mapping[str, Tally]
) -> dict[str, DataFrame]:
    """Run several specs with one scan and one shuffle; each result equals ``spec.over(records)``.

    Useful for sources that are expensive to read, such as CSV. Each row is exploded into one row
    per matching spec, with keys cast to strings so that all specs share a schema. The combined
    counts are checkpointed, and each result is read back with its original key types.
    """
    keys_by_spec = {name: spec.key_columns() for name, spec in specs.items()}
    key_slots = [
        f"key_{index}" for index in range(max(map(len, keys_by_spec.values())))
    ]
    key_structs = []
    for spec_id, (name, spec) in enumerate(specs.items()):
        padded_keys = zip_longest(key_slots, keys_by_spec[name], fillvalue=lit(None))
        string_keys = (key.cast("string").alias(slot) for slot, key in padded_keys)
        key_struct = struct(lit(spec_id).alias("tally"), *string_keys)
        key_structs.append(
            key_struct if spec.where is None else when(spec.where, key_struct)
        )
    exploded = records.select(inline(array(*key_structs))).filter("tally IS NOT NULL")
    counts = checkpoint(exploded.groupBy("tally", *key_slots).count())

    results = {}
    for spec_id, (name, spec) in enumerate(specs.items()):
        typed_keys = [
            f"try_cast({slot} AS {key_type}) AS `{key}`"
            for slot, (key, key_type) in zip(
                key_slots, records.select(*keys_by_spec[name]).dtypes
            )
        ]
        spec_counts = counts.filter(f"tally = {spec_id}").selectExpr(
            *typed_keys, "count"
        )
        results[name] = spec.arrange(spec_counts)
    return results
