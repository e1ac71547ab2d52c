"""Order-dependent operators that stay balanced when one key holds most rows.

A window partitioned by key sends every row of a key to one task, so a hot key
(or a single global order) would serialise the job.  These operators cut the
order into buckets first, on a number that never decreases along the order (the
first order column, or the microseconds of a timestamp).  Bucket boundaries are
approximate quantiles of that number, so each bucket holds about the same number
of rows even when traffic bursts; a hot key is split over many buckets.

Work inside a bucket is an ordinary window; what crosses buckets travels
through a small table with one row per (key, bucket), bounded by the number of
keys plus the number of buckets.  Boundaries are computed once, on the driver,
and become literals of the plan, so every branch of the plan (and every
recomputation after a lost executor) assigns the same buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

BUCKET = "_bucket"


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc() if isinstance(o, str) else o for o in order]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def default_basis(df: DataFrame, order: Sequence[str]) -> Column:
    """A number that never decreases along ``order``: its first column as BIGINT."""
    first = order[0]
    dtype = df.schema[first].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(first).cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(first)).cast("bigint")
    return F.col(first).cast("bigint")


def split_aggregate(basis: Column, buckets: int) -> Column:
    """Aggregate giving ``buckets - 1`` approximate quantiles of the basis.

    The rank error (1 / accuracy) is a tenth of a bucket, so buckets stay within
    about 10% of equal size.  Use it inside a one-row ``agg`` with other summaries.
    """
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(10_000, 10 * buckets)
    return F.percentile_approx(basis.cast("double"), probs, accuracy) if probs else F.array()


def basis_splits(df: DataFrame, order: Sequence[str], basis: Column | None = None,
                 buckets: int | None = None) -> list[float]:
    """Bucket boundaries for ``order``, from one aggregation over ``df``.

    Pass the raw table (before de-duplication, decoding or filters): any
    boundaries give correct results, because bucket numbers never decrease along
    the order, and Spark then reads just one column for them.
    """
    basis = default_basis(df, order) if basis is None else basis
    n = 2 * (buckets or shuffle_partitions(df))
    row = df.agg(split_aggregate(basis, n).alias("q")).first()
    return list(row["q"] or [])


def order_buckets(df: DataFrame, order: Sequence[str], basis: Column | None = None,
                  buckets: int | None = None, splits: Sequence[float] | None = None) -> DataFrame:
    """Tag rows with ``_bucket``, non-decreasing along ``order``.

    Computes the boundaries with one aggregation unless ``splits`` is given.  A
    null basis goes to bucket 0, before all others.
    """
    basis = default_basis(df, order) if basis is None else basis
    if splits is None:
        splits = basis_splits(df, order, basis, buckets)
    edges = [float("-inf"), *sorted({float(x) for x in splits if x is not None}), float("inf")]
    if len(edges) < 3:
        return df.withColumn(BUCKET, F.lit(0).cast("bigint"))
    with_basis = df.withColumn("_basis", F.coalesce(basis.cast("double"), F.lit(float("-inf"))))
    bucketed = Bucketizer(splits=edges, inputCol="_basis", outputCol=BUCKET).transform(with_basis)
    return bucketed.withColumn(BUCKET, F.col(BUCKET).cast("bigint")).drop("_basis")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  out: str, value: str | Column | None = None,
                  carried: DataFrame | None = None, carried_col: str = "n",
                  basis: Column | None = None, buckets: int | None = None,
                  splits: Sequence[float] | None = None) -> DataFrame:
    """Add ``out`` = running count (or running sum of ``value``) per key in ``order``.

    ``carried`` holds a starting total per key (columns ``keys`` + ``carried_col``),
    for example the state a previous micro-batch left behind.  The order must be
    total (unique per key) for the result to be deterministic.  Key columns must
    not be null; map a nullable key to a non-null surrogate first.  ``splits``
    are precomputed bucket boundaries (see :func:`basis_splits`), saving one job.
    """
    if not keys:
        # One global order: a constant key keeps the code below uniform.
        df = df.withColumn("_all", F.lit(0))
        carried = None if carried is None else carried.withColumn("_all", F.lit(0))
        return running_total(df, ["_all"], order, out, value, carried, carried_col,
                             basis, buckets, splits).drop("_all")
    amount = F.lit(1).cast("bigint") if value is None else (
        F.col(value) if isinstance(value, str) else value).cast("bigint")
    tagged = order_buckets(df.withColumn("_amount", amount), order, basis, buckets, splits)

    within = (Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", F.sum("_amount").over(within))

    totals = tagged.groupBy(*keys, BUCKET).agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    bases = totals.select(*keys, BUCKET,
                          F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    if carried is not None:
        start = carried.select(*keys, F.col(carried_col).cast("bigint").alias("_carry"))
        bases = bases.join(start, list(keys), "left").select(
            *keys, BUCKET, (F.col("_base") + F.coalesce("_carry", F.lit(0))).alias("_base"))

    return (local.join(bases, [*keys, BUCKET])
            .withColumn(out, (F.col("_local") + F.col("_base")).cast("bigint"))
            .drop("_amount", "_local", "_base", BUCKET))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 cols: Sequence[str], prefix: str = "prev_", basis: Column | None = None,
                 buckets: int | None = None,
                 splits: Sequence[float] | None = None) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same key.

    The previous row in ``order`` may sit in an earlier bucket; each bucket's last
    row per key is looked up in the small (key, bucket) table.  Columns named in
    ``order`` are always carried too, so ``prefix + order[0]`` is null exactly for
    the first row of a key.
    """
    carry = list(dict.fromkeys([*order, *cols]))
    tagged = order_buckets(df, order, basis, buckets, splits)
    within = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
    local = tagged.select(
        "*", F.row_number().over(within).alias("_rn"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in carry])

    lasts = tagged.groupBy(*keys, BUCKET).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    by_bucket = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(BUCKET)
    before = lasts.select(*keys, BUCKET, F.lag("_last").over(by_bucket).alias("_prev_last"))

    joined = local.join(before, [*keys, BUCKET], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}"))
          .alias(prefix + c) for c in carry])


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               out: str, basis: Column | None = None, buckets: int | None = None,
               splits: Sequence[float] | None = None) -> DataFrame:
    """Add ``out`` = largest ``value`` among earlier rows of the same key in ``order``.

    Null for a key's first row.  Same bucketing as :func:`running_total`: a window
    inside each bucket, and the maxima of earlier buckets from the small
    (key, bucket) table.
    """
    tagged = order_buckets(df, order, basis, buckets, splits)
    earlier = (Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
               .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("_local_max", F.max(value).over(earlier))
    peaks = tagged.groupBy(*keys, BUCKET).agg(F.max(value).alias("_peak"))
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(
        BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = peaks.select(*keys, BUCKET, F.max("_peak").over(before).alias("_prior_max"))
    joined = local.join(prior, [*keys, BUCKET])
    return (joined.withColumn(out, F.greatest("_local_max", "_prior_max"))
            .drop("_local_max", "_prior_max", BUCKET))


def sequence_numbers(df: DataFrame, order: Sequence[str], out: str = "seq",
                     base: int = 0, keys: Sequence[str] = (),
                     buckets: int | None = None,
                     splits: Sequence[float] | None = None) -> DataFrame:
    """Number rows base + 1, base + 2, ... without gaps in ``order`` (per key if given)."""
    numbered = running_total(df, list(keys), order, out, buckets=buckets, splits=splits)
    return numbered.withColumn(out, F.col(out) + F.lit(base).cast("bigint"))
