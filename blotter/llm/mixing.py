"""Mix sources to target weights on a low-discrepancy schedule, using only built-in functions.

Each source's documents are shuffled once per epoch and concatenated. The resulting stream is
truncated at the source's target and split into blocks with equal word counts. Schedule slots are
van der Corput points, mapped to sources by cumulative weight, and a source's n-th slot gets its
n-th block. Any contiguous range of the schedule therefore approximates the target proportions.

No source is sorted in a single task: its n rows are ranked within about sqrt(n) range buckets
(the ``band`` column). Only the table with one row per source uses an unpartitioned window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from blotter.llm.batches import WORD_PATTERN
from blotter.operators.joins import broadcast_by_row_count, broadcast_if_small
from blotter.workspace import checkpoint, materialize

# Maps a source name to its weight. Applied to a table with one row per source.
Weighting = Callable[[Column], Column]

# Number of equal-width bins of the unit interval, used to equi-join points to their source's range.
_CELLS = 4096


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""

    def get_weight(source: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(default))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that repeats ``cycle`` over sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in cycle])[index % len(cycle)]

    return get_weight


@dataclass(frozen=True)
class Mix:
    """A mixture of sources. Sizes, positions and lengths are in words.

    Attributes:
        documents: One row per input row, with a unique ``row_key``, ``doc_id``, ``source``,
            ``size``, and the source's ``source_size`` and ``target``.
        schedule: The mixture, to be read in ``slot`` and ``offset`` order. Each row selects
            ``length`` words, beginning at word ``start``, from the document identified by
            ``row_key`` and ``doc_id``, in the given ``epoch`` of its source.
    """

    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return each document with its sampled word count, ``taken``, summed across epochs."""
        totals = self.schedule.groupBy("row_key").agg(F.sum("length").alias("taken"))
        return self.documents.join(totals, "row_key", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Allocate a budget of ``volume`` times the corpus word count across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources by weight. Each source contributes its target, rounded to the nearest word,
    and no document is reused until all others in its source have been used. The result depends on
    the rows and the seed, but not on row order or partitioning.

    Null is treated as a regular source. Nothing is sampled from null or empty texts, or from
    sources with a non-positive weight. Duplicate rows count as separate documents, and rows with a
    null id are dropped.
    """
    if volume < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "The volume cannot be negative; epochs and block size must be positive."
        )
    word_count = regexp_count(documents[text_col].cast("string"), lit(WORD_PATTERN))
    doc_sizes = documents.select(
        monotonically_increasing_id().alias("row_key"),
        documents[id_col].cast("long").alias("doc_id"),
        documents[source_col].cast("string").alias("source"),
        coalesce(word_count, lit(0)).cast("long").alias("size"),
    )
    doc_sizes = materialize(doc_sizes.filter("doc_id IS NOT NULL"), "document-sizes")

    targets = _compute_source_targets(doc_sizes, weighting, volume, max_epochs)
    sources = checkpoint(_with_block_ranges(targets, block_words))
    source_lookup = broadcast_if_small(
        sources.withColumnRenamed("source", "name"), store=False
    )
    doc_sizes = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
    schedule = _split_into_blocks(doc_sizes, block_words, seed).join(
        _build_schedule(sources), ["source_no", "block"]
    )
    return Mix(
        doc_sizes.select(
            "row_key", "doc_id", "source", "size", "source_size", "target"
        ),
        schedule.select(
            "slot", "offset", "row_key", "doc_id", "epoch", "start", "length"
        ),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weighting: Weighting, volume: float, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: equal words per unit weight, up to each source's ceiling.

    Sources saturate in order of ceiling per unit weight. Assuming that exactly the sources before
    a given one are saturated gives a lower bound on the level, and the largest bound is exact.
    """
    sources = (
        doc_sizes.groupBy("source")
        .agg(count("*").alias("source_rows"), F.sum("size").alias("source_size"))
        .withColumn(
            "weight", greatest(weighting(col("source")).cast("double"), lit(0.0))
        )
        .withColumn(
            "ceiling", expr(f"if(weight > 0, source_size * {float(max_epochs)}D, 0)")
        )
    )
    asc_window = Window.orderBy(try_divide("ceiling", "weight"), "source")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_words = F.sum("ceiling").over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = Window.orderBy(try_divide("ceiling", "weight").desc(), desc("source"))
    remaining_words = volume * F.sum("source_size").over(full_window) - coalesce(
        saturated_words, lit(0)
    )
    levels = sources.withColumn(
        "level", try_divide(remaining_words, F.sum("weight").over(desc_window))
    )
    uncapped_target = F.max("level").over(full_window) * col("weight")
    return levels.withColumn("target", least("ceiling", uncapped_target))


def _with_block_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's number, word ``quota`` and cumulative block range ``[low, high)``."""
    source_window = Window.orderBy("source")
    return (
        targets.selectExpr(
            "source",
            "source_rows",
            "source_size",
            "target",
            "bigint(round(target)) AS quota",
        )
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn("source_no", row_number().over(source_window))
        .withColumn("high", F.sum("blocks").over(source_window))
        .withColumn("low", expr("high - blocks"))
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Return each schedule ``slot`` with its source and its rank within that source as ``block``.

    The first 2**k van der Corput points, scaled by 2**k, are the bit-reversed integers below 2**k,
    so each source gets exactly one slot per block. Points above the last source's range are left
    unassigned.
    """
    [(num_sources, num_blocks)] = sources.selectExpr(
        "count(*)", "coalesce(max(high), 0)"
    ).collect()
    bits = max(num_blocks - 1, 1).bit_length()
    cell_width = max(2**bits // _CELLS, 1)
    ranges = sources.filter("blocks > 0").selectExpr(
        "source_no",
        "low",
        "high",
        f"explode(sequence(low div {cell_width}, (high - 1) div {cell_width})) AS cell",
    )
    slots = (
        sources.sparkSession.range(2**bits)
        .selectExpr(
            "id AS slot",
            f"bigint(conv(rpad(reverse(bin(id)), {bits}, '0'), 2, 10)) point",
        )
        .withColumn("cell", expr(f"point div {cell_width}"))
        .join(broadcast_by_row_count(ranges, num_sources + _CELLS), "cell")
        .filter("low <= point AND point < high")
        .selectExpr(
            "slot", "source_no", f"floor(slot / {2**bits} * sqrt(high - low)) AS band"
        )
    )
    return _with_cumulative_offset(slots, ["slot"], lit(1), "block").drop("band")


def _split_into_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source's shuffled stream."""
    doc_epochs = (
        doc_sizes.filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) div source_size))"))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
        .withColumn("turn", expr(f"epoch + shiftrightunsigned(lot, 24) / {2**40}D"))
        .withColumn("band", expr("floor(turn * sqrt(source_rows))"))
        .select(
            "source_no", "band", "turn", "epoch", "row_key", "doc_id", "size", "quota"
        )
    )
    order_cols = ["turn", "doc_id", "size", "row_key"]
    spanned_blocks = f"sequence(first div {block_words}, (last - 1) div {block_words})"
    return (
        _with_cumulative_offset(doc_epochs, order_cols, col("size"), "first")
        .filter("first < quota")
        .withColumn("last", expr("least(first + size, quota)"))
        .withColumn("block", explode(expr(spanned_blocks)))
        .withColumn("from_word", expr(f"greatest(first, block * {block_words})"))
        .selectExpr(
            "source_no",
            "block",
            "row_key",
            "doc_id",
            "epoch",
            f"from_word % {block_words} AS offset",
            "from_word - first AS start",
            f"least(last, (block + 1) * {block_words}) - from_word AS length",
        )
    )


def _with_cumulative_offset(
    df: DataFrame, order_cols: list[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each source as ``output_col``.

    ``band`` must be non-decreasing when rows are sorted by ``order_cols``.
    """
    band_keys = ["source_no", "band"]
    running_total = F.sum("in_band").over(
        Window.partitionBy("source_no").orderBy("band")
    )
    band_offsets = (
        df.groupBy(*band_keys)
        .agg(F.sum(amount).alias("in_band"))
        .select(*band_keys, (running_total - col("in_band")).alias("before_band"))
    )
    band_window = (
        Window.partitionBy(*band_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("before_band") + F.sum(amount).over(band_window) - amount
    return (
        df.join(band_offsets, band_keys)
        .withColumn(output_col, offset)
        .drop("before_band")
    )
