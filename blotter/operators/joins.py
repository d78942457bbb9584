"""Join helpers that avoid shuffling large tables by measuring the size of the other side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from blotter.workspace import checkpoint

BROADCAST_SETTING = "spark.blotter.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Split block Bloom filter: each row is a block of eight 64-bit words, and each key sets one bit per
# word. With 32 keys per row, the false positive rate is about 1 in 800.
_BLOOM_WORDS, _BLOOM_ROW_KEYS = 8, 32
_BLOOM_ROW_BYTES = 24 + 8 * _BLOOM_WORDS


def broadcast_if_small(df: DataFrame, store: bool = True) -> DataFrame:
    """Measure the size of ``df``, then apply a broadcast or sort-merge join hint.

    Spark can only estimate the size of a derived DataFrame. By the time adaptive query execution
    (AQE) knows it, the large side has already been shuffled, which is the cost to avoid. Above the
    ``spark.blotter.maxBroadcastBytes`` threshold both sides are shuffled, and AQE splits skewed
    partitions.

    Args:
        store: Checkpoint ``df`` so that it is computed only once. Disable this if it is already
            materialised or cheap to compute.
    """
    join_side = checkpoint(df) if store else df
    return _apply_join_hint(join_side, _measure_size_bytes(join_side))


def broadcast_by_row_count(df: DataFrame, max_rows: int) -> DataFrame:
    """Apply a broadcast or sort-merge hint to a numeric DataFrame of at most ``max_rows`` rows."""
    return _apply_join_hint(df, max_rows * (16 + 8 * len(df.columns)))


def anti_join_keys(
    df: DataFrame, keys: DataFrame, key: str, store: bool = True
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys``. Rows with a null key are always kept.

    If the keys are too large to broadcast, a Bloom filter limits the shuffle to possible matches.

    Args:
        store: Checkpoint the distinct keys. Disable this if the keys are already materialised and
            have few duplicates.
    """
    excluded_keys = (
        checkpoint(keys.select(key).distinct()) if store else keys.select(key)
    )
    if _measure_size_bytes(excluded_keys) <= _get_broadcast_threshold(excluded_keys):
        return df.join(broadcast(excluded_keys), key, "left_anti").select(*df.columns)
    unmatched, candidates = split_by_bloom_filter(df, excluded_keys, key)
    return unmatched.unionByName(
        candidates.join(excluded_keys.hint("merge"), key, "left_anti")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``keys`` and candidate matches.

    ``keys`` should be materialised and distinct. They are broadcast as a Bloom filter, at under
    three bytes per key, so ``df`` is not shuffled. The filter is capped at the broadcast threshold,
    beyond which its false positive rate rises. Each output rescans ``df``, so it must be
    deterministic.

    Args:
        also: Rows matching this condition are added to the candidates regardless of their key.
    """
    num_blocks = min(
        1 + keys.count() // _BLOOM_ROW_KEYS,
        _get_broadcast_threshold(keys) // _BLOOM_ROW_BYTES,
    )
    if num_blocks < 1:
        return df.limit(0), df

    # Cast to a common type, because equal numbers of different types hash differently.
    typed_key = col(key).cast(df.select(key).union(keys.select(key)).schema[0].dataType)
    hashes = {
        "_slot": pmod(xxhash64(typed_key), lit(num_blocks)),
        "_bits": xxhash64(typed_key, lit(1)),
    }
    bit_masks = {
        f"_word_{index}": f"shiftleft(1L, int(shiftright(_bits, {6 * index}) & 63))"
        for index in range(_BLOOM_WORDS)
    }
    bloom_filter = checkpoint(
        keys.withColumns(hashes)
        .repartition("_slot")
        .groupBy("_slot")
        .agg(*(expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()))
    )
    probed = df.withColumns(hashes).join(broadcast(bloom_filter), "_slot", "left")
    all_bits_set = " AND ".join(
        f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in bit_masks.items()
    )
    is_candidate = (
        expr(all_bits_set)
        if also is None
        else expr(all_bits_set) | also.eqNullSafe(True)
    )
    unmatched = probed.filter(~is_candidate)
    candidates = probed.filter(is_candidate)
    return unmatched.drop(*hashes, *bit_masks), candidates.drop(*hashes, *bit_masks)


def _apply_join_hint(df: DataFrame, size: int) -> DataFrame:
    return broadcast(df) if size <= _get_broadcast_threshold(df) else df.hint("merge")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _measure_size_bytes(df: DataFrame) -> int:
    row_size_sql = " + ".join(["16L", *map(_field_size_sql, df.schema)])
    [(size,)] = df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").collect()
    return size


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the field's size in bytes per row."""
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"8 + coalesce(octet_length(to_json(`{field.name}`)), 0)"
