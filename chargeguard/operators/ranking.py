"""Positions and order statistics without a single-task window.

A window ordered over a whole table (``Window.orderBy(x)``) moves every row
to one task.  Instead, rows are cut into range buckets whose boundaries come
from approximate quantiles (or from a value range known to be uniform, such
as a hash); each bucket is counted, the few bucket totals are accumulated,
and the offsets are broadcast back, so the final window runs per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from chargeguard.session import materialize, scratch_dir

# Buckets used for global positions: at least POSITION_BUCKETS, and enough
# that a bucket holds about BUCKET_ROWS rows.  The offset table has one row
# per (group, bucket) and is broadcast only below OFFSET_BROADCAST_ROWS.
POSITION_BUCKETS = 1024
BUCKET_ROWS = 2_000_000
OFFSET_BROADCAST_ROWS = 1_000_000
# Order statistics are finished exactly once the candidate range holds at
# most this many rows.
EXACT_ROWS = 1_000_000
APPROX_ACCURACY = 10_000


def with_range_bucket(df: DataFrame, col: str, boundaries: list, out: str) -> DataFrame:
    """Add ``out``: the index of the range of ``col`` among ``boundaries``
    (sorted ascending), found by binary search in the JVM (MLlib's
    Bucketizer).  Values are compared as doubles, so the index is monotone
    non-decreasing in ``col`` for any numeric type."""
    inner = sorted(set(float(b) for b in boundaries))
    if not inner:
        return df.withColumn(out, F.lit(0).cast("long"))
    splits = [float("-inf")] + inner + [float("inf")]
    tmp = f"{out}_in"
    src = df.withColumn(tmp, F.col(col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(src)
    return bucketed.withColumn(out, F.col(out).cast("long")).drop(tmp)


def bucket_count(df: DataFrame, minimum: int = POSITION_BUCKETS) -> int:
    """Buckets for ``df`` so that each holds about BUCKET_ROWS rows; 1 when
    all rows fit in one bucket (no quantile pass is needed then)."""
    n = df.count()
    if n <= BUCKET_ROWS:
        return 1
    return max(minimum, -(-n // BUCKET_ROWS))


def quantile_boundaries(df: DataFrame, col: str, buckets: int) -> list:
    """Approximate, distinct ``buckets - 1`` cut points of ``col``."""
    qs = [i / buckets for i in range(1, buckets)]
    # Rank error is at most n / accuracy; keep it well below a bucket.
    accuracy = max(APPROX_ACCURACY, 20 * buckets)
    row = df.agg(F.percentile_approx(col, qs, accuracy).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return sorted(set(v for v in row["q"] if v is not None))


def with_positions(
    df: DataFrame,
    order_cols: list[str],
    out: str,
    by: list[str] | None = None,
    bucket: Column | None = None,
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``by`` group
    in ``order_cols`` order (ties broken by the later order columns; give a
    unique last column for a total order).

    ``bucket`` must be monotone in the order (non-decreasing when ascending).
    By default it is derived from approximate quantiles of the first order
    column."""
    by = list(by or [])
    first = order_cols[0]
    if bucket is None:
        present = df.filter(F.col(first).isNotNull())
        n_buckets = buckets or bucket_count(present)
        bounds = quantile_boundaries(present, first, n_buckets) if n_buckets > 1 else []
        withb = with_range_bucket(df, first, bounds, "_bucket")
        if descending:
            withb = withb.withColumn("_bucket", F.lit(len(bounds) + 1) - F.col("_bucket"))
    else:
        withb = df.withColumn("_bucket", bucket)
    counts = withb.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by).orderBy("_bucket") if by else Window.orderBy("_bucket")
    offsets = counts.select(
        *by,
        "_bucket",
        F.coalesce(
            F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    n_offsets = offsets.count()
    if n_offsets <= OFFSET_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = withb.join(offsets, [*by, "_bucket"], "inner")
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    wb = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return joined.withColumn(out, F.col("_offset") + F.row_number().over(wb) - 1).drop(
        "_bucket", "_offset"
    )


def kth_smallest(df: DataFrame, col: str, k: int):
    """The value at 0-based position ``k`` of ``col`` in ascending order
    (``col`` non-null).  Each round narrows the candidate range around the
    target rank with approximate quantiles and exact counts; once at most
    ``EXACT_ROWS`` candidates remain, a bounded top-k finishes exactly."""
    lo = hi = None
    below = 0
    eps = 3.0 / APPROX_ACCURACY
    while True:
        if lo is not None and lo == hi:
            return lo  # one value fills the whole range
        sub = df if lo is None else df.filter((F.col(col) >= lo) & (F.col(col) <= hi))
        m = sub.count()
        j = k - below
        if m <= EXACT_ROWS:
            row = sub.select(col).orderBy(col).offset(j).limit(1).first()
            return row[0]
        q = j / m
        q_lo, q_hi = max(0.0, q - eps), min(1.0, q + eps)
        vals = sub.agg(F.percentile_approx(col, [q_lo, q_hi], APPROX_ACCURACY).alias("q")).first()["q"]
        new_lo, new_hi = vals[0], vals[1]
        counts = sub.agg(
            F.count(F.when(F.col(col) < new_lo, 1)).alias("lt"),
            F.count(F.when(F.col(col) <= new_hi, 1)).alias("le"),
        ).first()
        if below + counts["lt"] <= k < below + counts["le"]:
            below += counts["lt"]
            lo, hi = new_lo, new_hi
        else:
            eps *= 4
            if eps >= 1.0:
                lo = hi = None
                below = 0
                eps = 1.0


def exact_quantiles(df: DataFrame, col: str, probs: list[float], by: list[str] | None = None) -> DataFrame:
    """(by..., quantiles): interpolated quantiles of the non-null values of ``col`` per group.

    Equal values are counted first and the counts accumulated over range
    buckets, so no task holds all values of a group."""
    by = list(by or [])
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    return quantiles_of_counts(materialize(counts, f"{scratch_dir(df.sparkSession, 'quantiles')}/counts"), col, probs, by)


def quantiles_of_counts(counts: DataFrame, col: str, probs: list[float], by: list[str]) -> DataFrame:
    """Like :func:`exact_quantiles`, of values that occur ``_n`` times each."""
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_total"))
    ranked = with_running_sums(counts, col, ["_n"], by=by)
    ranked = ranked.join(totals, by) if by else ranked.join(F.broadcast(totals.filter("_total IS NOT NULL")))
    found = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("_total") - 1)
        for side, rank in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            found.append(F.min(F.when(F.col("cum__n") > rank, F.col(col))).alias(f"_{side}{i}"))
    ends = ranked.groupBy(*by).agg(F.first("_total").alias("_total"), *found)
    values = []
    for i, p in enumerate(probs):
        place = F.lit(float(p)) * (F.col("_total") - 1)
        part = place - F.floor(place)
        lo, hi = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        # Between equal values, rounding must not give another one.
        values.append(F.when((part == 0) | (lo == hi), lo).otherwise((1 - part) * lo + part * hi))
    return ends.select(*by, F.array(*values).alias("quantiles"))


def with_running_sums(
    df: DataFrame,
    order_col: str,
    cols: list[str],
    by: list[str] | None = None,
    descending: bool = False,
    prefix: str = "cum_",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: the sum of ``c`` over the
    rows of the same ``by`` group at or before this row in ``order_col``
    order.  ``order_col`` must be unique within a group (aggregate first).

    Range buckets of ``order_col`` are totalled and accumulated in a small
    table; the per-row window then runs within one bucket only."""
    by = list(by or [])
    present = df.filter(F.col(order_col).isNotNull())
    n_buckets = buckets or bucket_count(present)
    bounds = quantile_boundaries(present, order_col, n_buckets) if n_buckets > 1 else []
    withb = with_range_bucket(df, order_col, bounds, "_bucket")
    if descending:
        withb = withb.withColumn("_bucket", F.lit(len(bounds) + 1) - F.col("_bucket"))
    totals = withb.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    w = Window.partitionBy(*by).orderBy("_bucket") if by else Window.orderBy("_bucket")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols],
    )
    if offsets.count() <= OFFSET_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = withb.join(offsets, [*by, "_bucket"], "inner")
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    wb = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(wb)).alias(f"{prefix}{c}") for c in cols],
    )
