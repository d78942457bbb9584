"""Apply the publisher's change feed to stored records and aggregate counts.

Both tables track the latest message applied to each record, so updates are idempotent. A feed can
be replayed, or applied in batches in any order, with the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.changes import NOT_DELETED, get_latest_messages
from blotter.operators.joins import broadcast_if_small, anti_join_keys
from blotter.operators.typed import with_date_columns
from blotter.schema import RECORD_COLUMNS
from blotter.sources.versioned import Commit, VersionedTable
from blotter.workspace import checkpoint

_COUNT_KEYS = ("year", "month", "category")
_APPLIED_COLUMNS = (
    "record_id",
    "message_id",
    "sent_at",
    "change_kind",
    "date_text",
    "category",
)


def with_null_change_metadata(records: DataFrame) -> DataFrame:
    """Select the record columns and add null ``message_id``, ``sent_at`` and ``change_kind``."""
    return records.selectExpr(
        *RECORD_COLUMNS,
        "CAST(NULL AS bigint) AS message_id",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "CAST(NULL AS string) AS change_kind",
    )


def apply_change_feed(
    target: DataFrame, feed: DataFrame, feed_keys: DataFrame | None = None
) -> DataFrame:
    """Upsert each record's latest message, replacing all its rows. Deletes remain as tombstones.

    An update to an unknown record inserts it, and a later update restores a deleted record. Rows
    with no matching message are unchanged.

    Args:
        feed_keys: The feed's ``record_id`` values, if the caller has already materialized them.
    """
    messages = target.filter("message_id IS NOT NULL").union(
        feed.select(*target.columns)
    )
    uncorrected = target.filter("message_id IS NULL")
    keys = feed if feed_keys is None else feed_keys
    unchanged = anti_join_keys(uncorrected, keys, "record_id", store=feed_keys is None)
    return get_latest_messages(messages).unionByName(unchanged)


class CorrectedRecords:
    """A merge-on-read table of incidents with the change feed applied.

    A merge commits only the changed records, so its cost scales with the feed rather than the
    table. Readers apply these deltas, and once enough accumulate, a merge compacts the table.

    Args:
        originals: The originally published records, used as the base until the first compaction.
        compact_after: Number of delta commits that triggers compaction.
        compact_share: Ratio of delta rows to base rows above which compaction is triggered.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        originals: DataFrame,
        compact_after: int = 30,
        compact_share: float = 0.05,
    ) -> None:
        self._originals = with_null_change_metadata(originals)
        self._table = VersionedTable(spark, path, self._originals.schema)
        self._compact_after = compact_after
        self._compact_share = compact_share

    def merge(self, feed: DataFrame) -> None:
        """Atomically merge a feed into the table, with the semantics of ``apply_change_feed``.

        The feed must be deterministic: it is read once for its ids and again for its messages.
        """
        messages = feed.select(*self._originals.columns)
        base, deltas = self._base_and_deltas()
        prior_messages = (
            self._table.read_commits(deltas) if deltas else messages.limit(0)
        )
        feed_keys = checkpoint(messages.select("record_id").distinct())
        changed_keys = prior_messages.select("record_id").union(feed_keys)
        if changed_keys.count() > self._compact_share * base.count():
            # A delta would be compacted immediately, so skip it and rewrite the table directly.
            self._table.replace(
                apply_change_feed(base, prior_messages.union(messages), changed_keys)
            )
            return
        self._table.append(get_latest_messages(messages))
        if len(deltas) + 1 >= self._compact_after:
            self._table.replace(self._with_deltas_applied())

    def read(self) -> DataFrame:
        """Return the current records, excluding deleted ones."""
        return self._with_deltas_applied().filter(NOT_DELETED).select(*RECORD_COLUMNS)

    def superseded(self) -> list[str]:
        """Return the paths superseded by the last compaction, for use by a retention policy."""
        return self._table.superseded()

    def _with_deltas_applied(self) -> DataFrame:
        base, deltas = self._base_and_deltas()
        return (
            apply_change_feed(base, self._table.read_commits(deltas))
            if deltas
            else base
        )

    def _base_and_deltas(self) -> tuple[DataFrame, list[Commit]]:
        commits = self._table.live_commits()
        if commits and commits[0].kind == "replace":
            return self._table.read_commits(commits[:1]), commits[1:]
        return self._originals, commits


class MonthlyCounts:
    """Incrementally maintained counts of records with a valid date, by year, month and category.

    Args:
        originals: The originally published records. They are aggregated once, and afterwards only
            used to look up records that a feed changes for the first time.
        compact_after: Number of commits that triggers compaction of the applied-message ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        originals: DataFrame,
        compact_after: int = 30,
    ) -> None:
        self._first_counts = VersionedTable(spark, f"{path}/first")
        self._counts = VersionedTable(spark, f"{path}/counts")
        self._applied = VersionedTable(spark, f"{path}/applied")
        self._originals = originals
        self._compact_after = compact_after

    def refresh(self, feed: DataFrame) -> None:
        """Subtract each changed record's old contribution to the counts and add its new one."""
        if not self._first_counts.exists():
            self._first_counts.replace(_sum_deltas(_count_deltas(self._originals, 1)))
        messages = feed.select(*_APPLIED_COLUMNS)
        applied = self._applied_before(messages)

        # The counts are committed last. If a run fails before then, its messages have a version
        # that never appears in the counts table, so later runs ignore them.
        version = max(self._counts.version(), self._applied.version()) + 1
        self._applied.append(get_latest_messages(applied.union(messages)), version)
        latest = self._applied.read_commits(self._applied.live_commits()[-1:])

        newly_changed_keys = messages.select("record_id").subtract(
            applied.select("record_id")
        )
        replaced = self._originals.join(
            broadcast_if_small(newly_changed_keys), "record_id", "left_semi"
        )
        deltas = (
            _count_deltas(latest.filter(NOT_DELETED), 1)
            .union(_count_deltas(applied.filter(NOT_DELETED), -1))
            .union(_count_deltas(replaced, -1))
        )
        self._counts.replace(_sum_deltas(self.read().union(deltas)), version)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return (self._counts if self._counts.exists() else self._first_counts).read()

    def restatement(self) -> DataFrame:
        """Return the original (``count_before``) and corrected (``count_after``) counts."""
        before = self._first_counts.read().selectExpr(
            *_COUNT_KEYS, "count AS old", "0L AS new"
        )
        after = self.read().selectExpr(*_COUNT_KEYS, "0L AS old", "count AS new")
        return (
            before.union(after)
            .groupBy(*_COUNT_KEYS)
            .agg(F.sum("old").alias("count_before"), F.sum("new").alias("count_after"))
        )

    def _applied_before(self, messages: DataFrame) -> DataFrame:
        """Return the latest message already applied to the counts for each incoming record id."""
        committed_versions = self._counts.versions()
        live_commits = self._applied.live_commits()
        commits = [
            c
            for c in live_commits
            if c.kind == "replace" or c.version in committed_versions
        ]
        if not commits:
            return messages.limit(0)
        ledger = self._applied.read_commits(commits)
        if len(commits) >= self._compact_after:
            self._applied.replace(get_latest_messages(ledger))
        feed_keys = broadcast_if_small(messages.select("record_id").distinct())
        return get_latest_messages(ledger.join(feed_keys, "record_id", "left_semi"))


def _count_deltas(records: DataFrame, sign: int) -> DataFrame:
    dated_records = with_date_columns(records).filter("year IS NOT NULL")
    return dated_records.selectExpr(*_COUNT_KEYS, f"{sign}L AS count")


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*_COUNT_KEYS).agg(F.sum("count").alias("count"))
    return totals.filter("count != 0")
