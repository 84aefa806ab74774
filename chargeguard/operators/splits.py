"""Train/test splits.

* :func:`ordered_split` - no shuffle: the last ``ceil(test_size * n)`` rows in
  ``txn_id`` order are the test set.  The boundary ``txn_id`` is found as an
  exact order statistic without sorting the table in one task.
* :func:`stratified_holdout_folds` - seeded stratified holdout and k folds of
  the remainder.  Rows are ordered per class by a seeded 64-bit hash of the
  key; positions come from uniform hash-range buckets, so no task holds a
  whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeguard.operators.ranking import BUCKET_ROWS, kth_smallest, with_positions


def split_boundary(keys: DataFrame, key: str = "txn_id", test_size: float = 0.2):
    """The smallest ``key`` of the test side, or None if the test side is
    empty.  ``keys`` has one row per distinct key."""
    n = keys.count()
    n_test = math.ceil(test_size * n)
    if n_test <= 0 or n == 0:
        return None
    return kth_smallest(keys.select(key), key, n - n_test)


def ordered_split(df: DataFrame, key: str = "txn_id", test_size: float = 0.2) -> DataFrame:
    """Add ``split``: 'test' for the last ``ceil(test_size * n)`` rows in
    ``key`` order, 'train' otherwise.  ``df`` has one row per distinct key."""
    boundary = split_boundary(df.select(key), key, test_size)
    if boundary is None:
        return df.withColumn("split", F.lit("train"))
    return df.withColumn(
        "split", F.when(F.col(key) >= F.lit(boundary), "test").otherwise("train")
    )


HASH_BUCKET_BITS = 10


def stratified_holdout_folds(
    df: DataFrame,
    label: str = "Class",
    key: str = "txn_id",
    seed: int = 123,
    holdout: float = 0.3,
    folds: int = 10,
) -> DataFrame:
    """Add ``role`` ('holdout' or 'fit') and ``fold`` (0..folds-1 for fit
    rows, NULL for holdout rows).

    ``ceil(holdout * n)`` rows are held out; each class gets
    ``floor(holdout * n_c)`` or one more (largest remainders first), so its
    count is within 1 of ``holdout * n_c``.  Fit rows of a class take folds
    round-robin in hash order, so fold sizes differ by at most 1.  ``df`` has
    one row per key and a non-null label."""
    class_counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(class_counts.values())
    # The top bits of a uniform hash give equal-width, equally full buckets;
    # enough of them that a bucket holds about BUCKET_ROWS rows.
    bits = max(HASH_BUCKET_BITS, math.ceil(math.log2(max(n, 1) / BUCKET_ROWS)) if n > BUCKET_ROWS else 0)
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = with_positions(
        df.withColumn("_h", h),
        ["_h", key],
        "_pos",
        by=[label],
        bucket=F.shiftright(F.col("_h"), 64 - bits),
    )
    total = math.ceil(holdout * n)
    base = {c: math.floor(holdout * m) for c, m in class_counts.items()}
    rest = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(holdout * class_counts[c] - base[c]), c))
    for c in order[: max(rest, 0)]:
        base[c] += 1
    quota = F.create_map(*[x for c, q in base.items() for x in (F.lit(c), F.lit(q))])
    q = F.element_at(quota, F.col(label))
    is_holdout = F.col("_pos") < q
    return ranked.select(
        *df.columns,
        F.when(is_holdout, "holdout").otherwise("fit").alias("role"),
        F.when(~is_holdout, F.pmod(F.col("_pos") - q, F.lit(folds)).cast("int")).alias("fold"),
    )
