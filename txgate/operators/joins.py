"""Joins that stay parallel when one key holds most of the rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A summary is broadcast if its rows, written out as JSON, take no more than this.
MAX_BROADCAST_BYTES = 32 * 2**20

_SALT_BUCKETS = 256

# At most so many keys are split, each into the most of these lanes that it can fill.
_HOT_KEYS = 4096
_SALT_BUCKET_TIERS = (4, 16, 64, 256, 1024, 4096)
_ROWS_PER_LANE = 32


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner-join rows with a far smaller table, which is read twice and so should be stored.

    A summary that is too large to broadcast is copied once per salt instead. The rows of a key
    are then dealt out over the copies by their `spread_by` columns.
    """
    size = summary.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(summary), list(keys))
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(_SALT_BUCKETS)).cast("int")
    )
    copies = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    # The planner doesn't count the copies, and might otherwise broadcast them after all.
    return salted.join(copies.hint("merge"), [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    weight: str | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """An inner, left, semi or anti join that splits the keys that many of `rows` share.

    The rows of each of the heaviest keys are dealt into lanes by their `spread_by` columns, and
    the table's rows of that key are copied to every lane. Only the hashes of a bounded number
    of heavy keys are collected, so the table may be of any size, and no setting is relied on.

    The rows are counted per key, unless the table has one row per key and its column `weight`
    already holds that count. That input is then read twice, so it should be cheap or stored.
    A narrower table that has the same keys as often as `rows` can be counted instead: `stored`.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    if weight is None:
        counted = rows if stored is None else stored
        counts = counted.groupBy(key_hash).agg(F.count("*").alias("_rows"))
    else:
        counts = table.select(key_hash, F.col(weight).alias("_rows"))
    lanes = _salt_buckets_by_key_hash(counts)
    if lanes is None:
        return rows.join(table, list(keys), how)

    def in_lanes(df: DataFrame, lane: Column) -> DataFrame:
        return df.select("*", key_hash).withColumn("_lane", lane).drop("_key_hash")

    dealt = in_lanes(rows, F.pmod(F.xxhash64(*spread_by), lanes).cast("int"))
    copied = in_lanes(table, F.explode(F.sequence(F.lit(0), lanes - 1)))
    # The planner doesn't count the copies, and might otherwise broadcast them.
    return dealt.join(copied.hint("merge"), [*keys, "_lane"], how).drop("_lane")


def _salt_buckets_by_key_hash(counts: DataFrame) -> Column | None:
    """The number of lanes for a `_key_hash`; None if no key is heavy enough to be split."""
    heavy = counts.filter(F.col("_rows") >= _SALT_BUCKET_TIERS[0] * _ROWS_PER_LANE)
    hashes = defaultdict(list)
    for key_hash, rows in heavy.orderBy(F.desc("_rows")).take(_HOT_KEYS):
        hashes[max(n for n in _SALT_BUCKET_TIERS if n * _ROWS_PER_LANE <= rows)].append(
            f"{key_hash}L"
        )
    cases = (
        f"WHEN _key_hash IN ({', '.join(own)}) THEN {lanes}"
        for lanes, own in hashes.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if hashes else None
