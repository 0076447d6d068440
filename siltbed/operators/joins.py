"""Null-safe joins and point-in-range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.sql import quoted, quoted_list
from siltbed.metadata import collect_metadata, broadcast_if_small, create_metadata_df

# Maximum number of key hashes to broadcast (16 MB of values).
MAX_BROADCAST_KEYS = 2_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe ``inner``, ``left``, ``left_semi`` or ``left_anti`` join."""
    aliases = {name: f"_right_{i}" for i, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def present_in(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``other`` (null-safe semi join)."""
    return join_null_safe(df, _keys(other, on), on, "left_semi")


def absent_from(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``other`` (null-safe anti join)."""
    return join_null_safe(df, _keys(other, on), on, "left_anti")


def _keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Deduplicate join keys, since AQE only handles left-side skew in semi and anti joins."""
    return df.select(*on).distinct()


def can_broadcast(n_keys: int) -> bool:
    return n_keys <= MAX_BROADCAST_KEYS


def prefilter_by_keys(
    df: DataFrame, other: DataFrame, on: Sequence[str], n_others: int
) -> DataFrame:
    """Return the rows whose join key is in ``other``, plus rare hash-collision false positives.

    If ``n_others``, the row count of ``other``, is small enough, the key hashes are broadcast to
    avoid a shuffle. The key columns must have the same types on both sides.
    """
    if not can_broadcast(n_others):
        return present_in(df, other, on)
    key_hash = f"xxhash64({quoted_list(on)})"
    other_hashes = F.broadcast(other.selectExpr(f"{key_hash} AS _wanted"))
    return df.join(other_hashes, F.expr(f"{key_hash} = _wanted"), "left_semi")


def join_ranges(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    point_col: str,
    bound_cols: tuple[str, str],
    keep_unranged: bool = False,
) -> DataFrame:
    """Join each integer point to the half-open ranges that share its key and contain it.

    Joining on the key alone would compare every point with every range. Instead, each range is
    binned, using its length rounded down to a power of 16 as the bin width, so it spans at most 17
    bins. Each point probes one bin per width in use. Cost scales with the number of matches, even
    for long, sparse or uneven ranges. The join key must have low cardinality, like log partitions.

    With ``keep_unranged``, points whose key has no ranges are kept, with null range columns.
    """
    point, (low, high) = quoted(point_col), map(quoted, bound_cols)
    shift = (
        f"least(60, 4 * CAST(log2(CAST({high} AS DECIMAL(20,0)) - {low}) / 4 AS INT))"
    )
    with_shift = ranges.where(f"{low} < {high}").selectExpr("*", f"{shift} AS _shift")
    binned = with_shift.selectExpr(
        "*",
        f"explode(sequence(shiftright({low}, _shift), shiftright({high} - 1, _shift))) AS _bin",
    )
    per_key = binned.groupBy(*on).agg(
        F.expr("collect_set(_shift) AS _shifts"), F.count("*")
    )
    key_stats = collect_metadata(per_key)
    widths = create_metadata_df(points.sparkSession, key_stats, per_key.schema.toDDL())
    how = "left" if keep_unranged else "inner"
    return (
        points.join(
            broadcast_if_small(widths.select(*on, "_shifts"), len(key_stats)),
            list(on),
            how,
        )
        .selectExpr("* EXCEPT (_shifts)", "explode_outer(_shifts) AS _shift")
        .selectExpr("*", f"shiftright({point}, _shift) AS _bin")
        .join(
            broadcast_if_small(binned, sum(n for *_, n in key_stats)),
            [*on, "_shift", "_bin"],
            how,
        )
        .where(f"_shift IS NULL OR ({point} >= {low} AND {point} < {high})")
        .drop("_shift", "_bin")
    )
