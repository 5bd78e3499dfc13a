"""Exact global ordering without a single-partition window.

``NTILE``, ``RANK``, ``PERCENT_RANK`` and an exact median are defined over a
whole table. Spark evaluates an unpartitioned window on one task, which does
not scale. Instead:

1. range-partition the rows on the full sort key and sort each partition;
2. tag every row with its partition id and its index inside the partition
   (``monotonically_increasing_id`` keeps that index in its low 33 bits);
3. checkpoint the result to reliable storage: range bounds come from a sample
   of rows whose order after a shuffle is not fixed, so the two passes below
   must read one frozen copy, and the copy survives a lost executor;
4. count rows per partition (one small row per partition reaches the driver)
   and turn the counts into starting offsets;
5. position = offset of the row's partition + index inside it; the offsets
   table has one row per partition, a bound known before it is broadcast.

Every step is a built-in operator. A heavy tie spreads over many partitions
because the key includes a unique tie-breaker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

_PART = "__part"
_ROW = "__row"
_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position"
                     ) -> tuple[DataFrame, int]:
    """Add the 0-based position of every row in the order ``order``.

    ``order`` should be a total order (end it with a unique column) so that
    positions are reproducible. Returns the frame and its row count.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_ROW, F.monotonically_increasing_id()))
    frozen = ranged.checkpoint(eager=True)
    sizes = sorted((r[0], r[1]) for r in frozen.groupBy(_PART).count().collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    table = spark.createDataFrame(offsets or [(0, 0)], f"{_PART} int, __offset long")
    local = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), _LOW_BITS)
    out = frozen.join(F.broadcast(table), _PART) \
        .withColumn(name, F.col("__offset") + local).drop(_PART, _ROW, "__offset")
    return out, running


def ntile_from_position(position: Column, n: int, buckets: int) -> Column:
    """``NTILE(buckets)`` for a 0-based position among ``n`` rows.

    Buckets hold ``n div buckets`` rows and the first ``n mod buckets`` hold
    one more, as SQL's ``NTILE`` does.
    """
    q, r = divmod(n, buckets)
    if q == 0:
        return (position + 1).cast("int")
    big = r * (q + 1)
    first = F.call_function("div", position, F.lit(q + 1).cast("long")) + 1
    rest = F.call_function("div", position - big, F.lit(q).cast("long")) + r + 1
    return F.when(position < big, first).otherwise(rest).cast("int")


def quantile_score(df: DataFrame, order: Sequence[Column], name: str, buckets: int = 5
                   ) -> DataFrame:
    """Equal-count bucket 1..``buckets`` of every row in a total order."""
    ranked, n = global_positions(df, order, "__pos")
    return ranked.withColumn(name, ntile_from_position(F.col("__pos"), n, buckets)).drop("__pos")


def quantile_scores(df: DataFrame, values: Mapping[str, Column], tiebreak: str, buckets: int = 5) -> DataFrame:
    """Several equal-count buckets 1..``buckets`` of every row, from one sort.

    ``values`` maps each new column to what it ranks, ascending with NULLs first; all need
    one type. ``tiebreak`` is a unique column. Only values and ``tiebreak`` are sorted. The
    first row of each bucket reaches the driver, and every row is then scored by comparing it
    with these, without a join.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    names = sorted(values)
    stacked = df.select(tiebreak, F.inline(F.array(*(
        F.struct(F.lit(i).alias("__score"), values[name].alias("__value")) for i, name in enumerate(names)))))
    ranked, rows = global_positions(stacked, [F.col(c).asc() for c in ("__score", "__value", tiebreak)], "__pos")
    n = rows // len(names)
    q, r = divmod(n, buckets)
    starts = [start for b in range(1, buckets) if (start := b * q + min(b, r)) < n]
    firsts = ranked.where(F.col("__pos").isin([i * n + start for i in range(len(names)) for start in starts])) \
        .select("__score", "__value", tiebreak).collect()
    kind = stacked.schema["__value"].dataType

    def score(i: int, name: str) -> Column:
        own = F.struct(values[name].alias("value"), F.col(tiebreak).alias("tie"))
        reached = [(own >= F.struct(F.lit(first["__value"]).cast(kind).alias("value"), F.lit(first[tiebreak]).alias("tie")))
                   .cast("int") for first in firsts if first["__score"] == i]
        return sum(reached, F.lit(1))
    return df.select("*", *(score(names.index(name), name).alias(name) for name in values))


def tie_rank(df: DataFrame, value: str, order: Sequence[Column], tiebreak: Sequence[Column],
             rank_name: str = "rank") -> tuple[DataFrame, int]:
    """``RANK()`` over the whole table: 1 + rows ahead of the row's tie group.

    ``order`` sorts on ``value`` alone (its direction and NULL placement);
    ``tiebreak`` makes the order total. Rows with equal ``value`` (NULLs
    included) share the smallest position of their group. The group starts
    come from a partial aggregate, so a value shared by very many rows is
    collapsed before it is shuffled; the join back is sized at run time by
    adaptive execution (broadcast when small, skew-split otherwise).
    """
    ranked, n = global_positions(df, list(order) + list(tiebreak), "__pos")
    starts = ranked.groupBy(F.col(value).alias("__value")).agg(F.min("__pos").alias("__start"))
    joined = ranked.join(starts, ranked[value].eqNullSafe(starts["__value"]))
    out = joined.withColumn(rank_name, (F.col("__start") + 1).cast("bigint")) \
        .drop("__pos", "__value", "__start")
    return out, n


def previous_in_order(df: DataFrame, entity: str, order: Sequence[Column],
                      carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """For every row, columns ``carry`` of the preceding row of the same entity.

    ``order`` must start with ``entity`` and be total. Positions over the whole
    table replace a window partitioned by entity: one entity holding a large
    share of all rows is spread across many tasks by the range partitioning,
    and the previous row is found with an equi-join on ``position - 1``,
    whose keys are unique and so never skewed.
    """
    ranked, _ = global_positions(df, order, "__pos")
    prev = ranked.select(
        (F.col("__pos") + 1).alias("__next"),
        F.col(entity).alias("__prev_entity"),
        *(F.col(c).alias(prefix + c) for c in carry))
    joined = ranked.join(prev, ranked["__pos"] == prev["__next"], "left")
    same = F.col("__prev_entity").eqNullSafe(F.col(entity))
    return joined.select(
        *(F.col(c) for c in df.columns),
        *(F.when(same, F.col(prefix + c)).alias(prefix + c) for c in carry))


def global_rank(df: DataFrame, value: str, order: Sequence[Column],
                tiebreak: Sequence[Column]) -> DataFrame:
    """``rank`` and ``percent_rank`` of every row over the whole table.

    ``percent_rank = (rank - 1) / (n - 1)``, and 0 when there is one row.
    """
    ranked, n = tie_rank(df, value, order, tiebreak, "rank")
    percent = ((F.col("rank") - 1).cast("double") / F.lit(float(n - 1))) if n > 1 \
        else F.lit(0.0)
    return ranked.withColumn("percent_rank", percent.cast("double"))


def event_gaps(df: DataFrame, entity: str, ts: str, tiebreak: str) -> DataFrame:
    """Previous event time per entity and the elapsed days since it.

    Adds ``prev_<ts>`` (NULL for an entity's first event) and
    ``days_since_prev`` (seconds / 86400, a double). Events at one instant are
    ordered by ``tiebreak`` and give 0.
    """
    order = [F.col(entity).asc(), F.col(ts).asc(), F.col(tiebreak).asc()]
    prev = previous_in_order(df, entity, order, [ts])
    seconds = (F.col(ts) - F.col(f"prev_{ts}")).cast("interval second").cast("decimal(20,6)")
    return prev.withColumn("days_since_prev", seconds.cast("double") / 86400.0)


def place_within(df: DataFrame, entity: str, order: Sequence[Column], name: str = "place") -> DataFrame:
    """The row's place, from 1, among the rows of its entity in the total order ``order``.

    Positions over the whole table replace a window per entity, so an entity with very
    many rows is spread over many tasks. Only entities with several rows are joined back.
    """
    ranked, _ = global_positions(df, [F.col(entity).asc(), *order], "__pos")
    # Written first: then both sides of the join are plain shuffles, and a large entity is split over tasks.
    starts = ranked.groupBy(F.col(entity).alias("__entity")) \
        .agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__rows")) \
        .where(F.col("__rows") > 1).drop("__rows").checkpoint()
    joined = ranked.join(starts, ranked[entity] == starts["__entity"], "left")
    place = F.coalesce(F.col("__pos") - F.col("__start"), F.lit(0)) + 1
    return joined.select(*(ranked[c] for c in df.columns), place.cast("bigint").alias(name))


def group_quantiles(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str,
                    buckets: int = 5) -> DataFrame:
    """``NTILE(buckets)`` within each group of a total order, from one sort of all groups.

    The groups' sizes reach the driver, one small row each: use it for groups whose number
    is bounded, such as calendar months.
    """
    ranked, _ = global_positions(df, [*(F.col(g).asc() for g in groups), *order], "__pos")
    sizes = ranked.groupBy(*groups).agg(F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__rows"))
    sizes = df.sparkSession.createDataFrame(sizes.collect(), sizes.schema)
    inside, rows = F.col("__pos") - F.col("__start"), F.col("__rows")
    small = F.call_function("div", rows, F.lit(buckets).cast("long"))
    # The first ``rows mod buckets`` buckets hold one row more.
    in_larger = (rows % buckets) * (small + 1)
    bucket = F.when(inside < in_larger, F.call_function("div", inside, small + 1)) \
        .otherwise(rows % buckets + F.call_function("div", inside - in_larger, F.greatest(small, F.lit(1))))
    return ranked.join(F.broadcast(sizes), list(groups)) \
        .select(*(ranked[c] for c in df.columns), (bucket + 1).cast("int").alias(name))
