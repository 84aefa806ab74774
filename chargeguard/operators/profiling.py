"""Data profiling: binning, per-group distributions, column summaries,
frequent values, histograms, correlations and associations.

All statistics are aggregations with map-side partial aggregation; only
fixed-size results (edges of a handful of bins, one row of totals) reach the
driver.  Exact quantiles are read off running counts over range buckets; the
``approx`` variants use ``percentile_approx`` (a bounded sketch per group), one
pass instead of several.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.operators.ranking import exact_quantiles, quantiles_of_counts
from chargeguard.session import materialize, scratch_dir
from chargeguard.sources.transactions import nan_to_null

ship_with_tasks(__name__)

APPROX_ACCURACY = 10_000
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, NUMERIC_TYPES)


def _valid(col: str) -> Column:
    """The column as double, NULL where missing or NaN."""
    return nan_to_null(F.col(col).cast("double"))


# ---------------------------------------------------------------------------
# Quantile bins.


def quantile_edges(df: DataFrame, column: str, q: int, approx: bool = False) -> list[float]:
    """Edges at i/q (i = 0..q) over non-missing values, duplicates merged.
    The edges are q + 1 numbers, the only thing collected."""
    v = _valid(column)
    probs = [i / q for i in range(q + 1)]
    if approx:
        row = df.agg(
            F.percentile_approx(v, probs, APPROX_ACCURACY).alias("e"), F.min(v).alias("lo"), F.max(v).alias("hi")
        ).first()
        if row["e"] is None:
            return []
        edges = [float(x) for x in row["e"]]
        edges[0], edges[-1] = float(row["lo"]), float(row["hi"])
    else:
        row = exact_quantiles(df.select(v.alias("_v")), "_v", probs).first()
        if row is None or row["quantiles"][0] is None:
            return []
        edges = [float(x) for x in row["quantiles"]]
    return sorted(set(edges))


def assign_bins(df: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """Add ``bin``, ``lower``, ``upper``: bin b covers (e_b, e_b+1], the first
    also holds the minimum; NULL for a missing value."""
    v = _valid(column)
    if len(edges) == 0:
        return df.select("*", *[F.lit(None).cast(t).alias(n) for n, t in (("bin", "int"), ("lower", "double"), ("upper", "double"))])
    interior = edges[1:-1]
    b = sum((F.when(v > F.lit(e), 1).otherwise(0) for e in interior), F.lit(0))
    last = max(len(edges) - 2, 0)
    b = F.least(b, F.lit(last))
    lowers = F.array(*[F.lit(e) for e in edges])
    upper_idx = F.least(b + 1, F.lit(len(edges) - 1))
    return df.select(
        "*",
        F.when(v.isNotNull(), b.cast("int")).alias("bin"),
        F.when(v.isNotNull(), F.element_at(lowers, b + 1)).alias("lower"),
        F.when(v.isNotNull(), F.element_at(lowers, upper_idx + 1)).alias("upper"),
    )


def class_share_by_bin(df: DataFrame, column: str, bins: int, label: str = "Class") -> DataFrame:
    """Per quantile bin: percent of all frauds and of all legitimate rows in
    it; denominators include rows with a missing value."""
    edges = quantile_edges(df, column, bins)
    binned = assign_bins(df, column, edges)
    totals = df.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("F"), F.count(F.when(F.col(label) == 0, 1)).alias("L")
    ).first()
    f_total, l_total = totals["F"], totals["L"]
    counts = (
        binned.filter(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(
            F.count(F.when(F.col(label) == 1, 1)).alias("f"),
            F.count(F.when(F.col(label) == 0, 1)).alias("l"),
        )
    )
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(i, edges[i], edges[min(i + 1, len(edges) - 1)]) for i in range(max(len(edges) - 1, 1 if edges else 0))],
        "bin int, lower double, upper double",
    )

    def share(c: str, tot: int) -> Column:
        if not tot:
            return F.lit(None).cast("double")
        return F.lit(100.0) * F.coalesce(F.col(c), F.lit(0)) / F.lit(float(tot))

    return F.broadcast(grid).join(counts, "bin", "left").select(
        "bin", "lower", "upper", share("f", f_total).alias("fraud_users"), share("l", l_total).alias("no_fraud_users")
    )


# ---------------------------------------------------------------------------
# Per-group distributions.


def violin_stats(
    df: DataFrame, column: str, groups: list[str], approx: bool = False
) -> DataFrame:
    """Quartiles and 1.5-IQR whiskers of ``column`` per group; rows with a
    missing group key or value are left out."""
    v = _valid(column)
    rows = df.select(*groups, v.alias("_v")).filter(F.col("_v").isNotNull())
    for g in groups:
        rows = rows.filter(F.col(g).isNotNull())
    quartiles = [0.25, 0.5, 0.75]
    spans = [F.count(F.lit(1)).alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max")]
    if approx:
        q = rows.groupBy(*groups).agg(*spans, F.percentile_approx("_v", quartiles, APPROX_ACCURACY).alias("_q"))
    else:
        exact = exact_quantiles(rows, "_v", quartiles, groups).withColumnRenamed("quantiles", "_q")
        q = rows.groupBy(*groups).agg(*spans).join(exact, groups)
    q = q.select(
        *groups,
        "n",
        "min",
        "max",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *groups, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi")
    )
    whiskers = (
        rows.join(fences, groups, "inner")
        .groupBy(*groups)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
            F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        )
    )
    return q.join(whiskers, groups, "inner").select(
        *groups, "n", "min", "whisker_low", "q1", "median", "q3", "whisker_high", "max"
    )


GRID_POINTS = 100


def kernel_density(df: DataFrame, column: str, groups: list[str], points: int = GRID_POINTS) -> DataFrame:
    """Gaussian KDE per group on ``points`` grid points from min - 2bw to
    max + 2bw with Scott's bandwidth bw = s * n^(-1/5); groups with n < 2 or
    s = 0 give no rows.

    Every value adds its kernel to each grid point; the per-row terms are
    summed by a map-side partial aggregation, so only (group, point) partial
    sums are shuffled."""
    v = _valid(column)
    rows = df.select(*groups, v.alias("_v")).filter(F.col("_v").isNotNull())
    for g in groups:
        rows = rows.filter(F.col(g).isNotNull())
    stats = (
        rows.groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("_v").alias("_s"),
            F.min("_v").alias("_min"),
            F.max("_v").alias("_max"),
        )
        .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_bw", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .withColumn("_x0", F.col("_min") - 2 * F.col("_bw"))
        .withColumn("_dx", (F.col("_max") + 2 * F.col("_bw") - F.col("_x0")) / F.lit(points - 1))
    )
    grid = F.posexplode(F.sequence(F.lit(0), F.lit(points - 1)))
    terms = (
        rows.join(stats, groups, "inner")
        .select(*groups, "_v", "_n", "_bw", "_x0", "_dx", grid)
        .select(
            *groups,
            F.col("pos").alias("point"),
            (F.col("_x0") + F.col("pos") * F.col("_dx")).alias("x"),
            (
                F.exp(-0.5 * F.pow((F.col("_x0") + F.col("pos") * F.col("_dx") - F.col("_v")) / F.col("_bw"), 2))
                / (F.col("_bw") * F.lit(math.sqrt(2 * math.pi)) * F.col("_n"))
            ).alias("_k"),
        )
    )
    return terms.groupBy(*groups, "point").agg(F.first("x").alias("x"), F.sum("_k").alias("density")).select(
        *groups, F.col("point").cast("int").alias("point"), "x", "density"
    )


# ---------------------------------------------------------------------------
# Column profile.

PROFILE_COLUMNS = [
    "column",
    "present",
    "missing",
    "distinct",
    "zeros",
    "min",
    "max",
    "mean",
    "std",
    "q25",
    "q50",
    "q75",
    "skewness",
    "kurtosis",
    "table_rows",
    "duplicate_rows",
]


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, exact, _n): how often each present number occurs, by the column's index.

    ``exact`` tells apart long numbers that are equal as doubles."""

    def entry(i: int, c: str) -> Column:
        exact = F.col(c) if isinstance(df.schema[c].dataType, T.LongType) else F.lit(None)
        return F.struct(F.lit(i).alias("column"), _valid(c).alias("value"), exact.cast("long").alias("exact"))

    values = df.select(F.explode(F.array(*[entry(i, c) for i, c in enumerate(columns)])).alias("v")).select("v.*")
    return values.filter(F.col("value").isNotNull()).groupBy("column", "value", "exact").agg(F.count(F.lit(1)).alias("_n"))


def column_moments(df: DataFrame, column: str) -> DataFrame:
    """One row: all rows, those with a value and, for numbers, zeros, range and moments.

    Java leaves very long methods uncompiled, such as those made for the moments of
    several columns at once; reading single columns of a table again is cheap."""
    rows = F.count(F.lit(1)).alias("rows")
    if not is_numeric(df, column):
        return df.agg(rows, F.count(column).alias("present"))
    v = F.col("v")
    return df.select(_valid(column).alias("v")).agg(
        rows,
        F.count(v).alias("present"),
        F.count(F.when(v == 0, 1)).alias("zeros"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.skewness(v).alias("g1"),
        F.kurtosis(v).alias("g2"),
    )


def column_profile(df: DataFrame, approx: bool = False) -> DataFrame:
    """One row per column of ``df`` (see PROFILE_COLUMNS).  Skewness and
    kurtosis are the bias-corrected sample statistics G1 and G2 (0 for a
    constant column); quartiles are linear-interpolated (approximate ranks
    with ``approx``), and so is ``distinct`` (HyperLogLog++, 1% standard error).

    Moments, duplicate rows and how often each value occurs are found apart;
    only their few resulting numbers are combined."""
    spark = df.sparkSession
    cols = df.columns
    numeric = [c for c in cols if is_numeric(df, c)]
    val = {c: (_valid(c) if c in numeric else F.col(c)) for c in cols}
    moments = {c: column_moments(df, c).first() for c in cols}
    # Distinct values are counted in their own type: long numbers can be equal as doubles.
    own = {c: nan_to_null(c) if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)) else F.col(c) for c in cols}
    quartiles = [0.25, 0.5, 0.75]
    quarts: dict[str, list] = {}
    distincts: dict[str, int] = {}
    if approx:
        distincts = df.agg(*[F.approx_count_distinct(own[c], 0.01).alias(c) for c in cols]).first().asDict()
        if numeric:
            quarts = df.agg(*[F.percentile_approx(val[c], quartiles, APPROX_ACCURACY).alias(c) for c in numeric]).first().asDict()
    else:
        # How often each value occurs gives both the distinct values and the quartiles.
        counted = [c for c in numeric if not isinstance(df.schema[c].dataType, T.DecimalType)]
        if counted:
            counts = materialize(_value_counts(df, counted), f"{scratch_dir(spark, 'profile')}/counts")
            distincts = {counted[r["column"]]: r["d"] for r in counts.groupBy("column").agg(F.count("*").alias("d")).collect()}
            quarts = {counted[r["column"]]: r["quantiles"] for r in quantiles_of_counts(counts, "value", quartiles, ["column"]).collect()}
        for c in set(numeric) - set(counted):
            quarts |= {c: r["quantiles"] for r in exact_quantiles(df.select(val[c].alias("value")), "value", quartiles).collect()}
        others = [c for c in cols if c not in counted]
        if others:
            distincts |= df.agg(*[F.count_distinct(own[c]).alias(c) for c in others]).first().asDict()
    dups = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("d"))
        .first()["d"]
    )
    rows_total = moments[cols[0]]["rows"]
    out = []
    for c in cols:
        found = moments[c]
        n = found["present"]
        row = [c, n, rows_total - n, distincts.get(c, 0)]
        if c in numeric:
            std, g1, g2 = found["std"], found["g1"], found["g2"]
            skew = kurt = None
            if n >= 3 and std is not None:
                skew = 0.0 if std == 0 else (None if g1 is None else g1 * math.sqrt(n * (n - 1)) / (n - 2))
            if n >= 4 and std is not None:
                kurt = 0.0 if std == 0 else (None if g2 is None else ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
            q = quarts.get(c) or [None, None, None]
            row += [
                found["zeros"],
                _float(found["min"]),
                _float(found["max"]),
                found["mean"],
                std,
                *[_float(x) for x in q],
                skew,
                kurt,
            ]
        else:
            row += [None] * 10
        row += [rows_total, dups]
        out.append(tuple(row))
    schema = (
        "column string, present long, missing long, distinct long, zeros long, min double, max double, "
        "mean double, std double, q25 double, q50 double, q75 double, skewness double, kurtosis double, "
        "table_rows long, duplicate_rows long"
    )
    return spark.createDataFrame(out, schema)


def _float(x):
    return None if x is None else float(x)


# ---------------------------------------------------------------------------
# Frequent values and histograms.

TOP_K_BUCKETS = 64


def frequent_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values per column (ties by value
    ascending), with count and share of all rows.

    Values are counted per (column, value) with partial aggregation; the top
    k is first taken within hash buckets of the values, then over the at most
    k * TOP_K_BUCKETS survivors, so no task ranks all distinct values."""
    rows_total = df.count()
    parts = []
    for c in columns:
        num = is_numeric(df, c)
        # Numbers order numerically, text by code points.
        num_key = F.col(c).cast("double") if num else F.lit(None).cast("double")
        parts.append(
            df.filter(F.col(c).isNotNull()).select(
                F.lit(c).alias("column"),
                F.col(c).cast("string").alias("value"),
                num_key.alias("_num"),
            )
        )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counts = values.groupBy("column", "value", "_num").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("_num").asc_nulls_last(), F.col("value").asc()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(TOP_K_BUCKETS))
    local = counts.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("column", "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "column",
        F.col("rank").cast("int").alias("rank"),
        "value",
        "count",
        (F.col("count") / F.lit(float(rows_total))).alias("share"),
    )


def equal_width_histograms(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins per column over non-missing values: bin i is
    [a + i*w, a + (i+1)*w), the last also holds the maximum."""
    spark = df.sparkSession
    ranges = df.agg(
        *[F.min(_valid(c)).alias(f"lo_{i}") for i, c in enumerate(columns)],
        *[F.max(_valid(c)).alias(f"hi_{i}") for i, c in enumerate(columns)],
    ).first()
    grid_rows, parts = [], []
    for i, c in enumerate(columns):
        a, b = ranges[f"lo_{i}"], ranges[f"hi_{i}"]
        if a is None:
            continue
        w = (b - a) / bins
        for j in range(bins):
            grid_rows.append((c, j, a + j * w, a + (j + 1) * w))
        v = _valid(c)
        if w == 0:
            idx = F.lit(0)
        else:
            raw = F.floor((v - F.lit(a)) / F.lit(w)).cast("int")
            raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
            # Align with the reported bounds a + i*w exactly.
            lower = F.lit(a) + raw * F.lit(w)
            upper = F.lit(a) + (raw + 1) * F.lit(w)
            idx = F.when((v < lower) & (raw > 0), raw - 1).when((v >= upper) & (raw < bins - 1), raw + 1).otherwise(raw)
        parts.append(df.select(F.lit(c).alias("column"), F.when(v.isNotNull(), idx).alias("bin")))
    grid = spark.createDataFrame(grid_rows, "column string, bin int, lower double, upper double")
    if not parts:
        return grid.withColumn("count", F.lit(0).cast("long"))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counts = values.filter(F.col("bin").isNotNull()).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    return F.broadcast(grid).join(counts, ["column", "bin"], "left").select(
        "column", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


# ---------------------------------------------------------------------------
# Correlations and associations.


def pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Moments of each two columns over the rows that have both, one row per two columns."""
    sums, low, high = 0.0, np.inf, -np.inf
    names: list[str] = []
    for batch in batches:
        names = list(batch.columns)
        x = batch.to_numpy("float64")
        there = ~np.isnan(x)
        z, m = np.where(there, x, 0.0), there.astype("float64")
        # Entry (i, j) is about column i where j is there too.
        sums = sums + np.stack([m.T @ m, z.T @ m, (z * z).T @ m, z.T @ z])
        beside = [x if there[:, j].all() else x[there[:, j]] for j in range(len(names))]
        low = np.fmin(low, np.stack([np.fmin.reduce(part, axis=0, initial=np.inf) for part in beside], axis=1))
        high = np.fmax(high, np.stack([np.fmax.reduce(part, axis=0, initial=-np.inf) for part in beside], axis=1))
    if names:
        i, j = np.triu_indices(len(names), 1)
        n, s, q, p = sums
        found = [n[i, j], s[i, j], s[j, i], q[i, j], q[j, i], p[i, j], low[i, j], low[j, i], high[i, j], high[j, i]]
        columns = {"column_a": np.array(names)[i], "column_b": np.array(names)[j]}
        yield pd.DataFrame(columns | dict(zip(PAIR_SUMS + PAIR_ENDS, found)))


PAIR_SUMS = ["n", "sa", "sb", "qa", "qb", "p"]
PAIR_ENDS = ["low_a", "low_b", "high_a", "high_b"]


def pearson_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sample Pearson correlation of every unordered pair (a < b by name)
    over rows where both are present; NULL with fewer than two rows or a
    zero deviation.

    Each task adds up the moments of all pairs at once, as matrix products
    over batches of rows, and only these sums are shuffled."""
    names = sorted(columns)
    means = df.agg(*[F.avg(_valid(c)).alias(c) for c in names]).first()
    # Sums of squares of values far from 0 would lose their last digits.
    centred = df.select(*[(_valid(c) - F.lit(means[c] or 0.0)).alias(c) for c in names])
    schema = "column_a string, column_b string, " + ", ".join(f"{c} double" for c in PAIR_SUMS + PAIR_ENDS)
    ends = [(F.min if c.startswith("low") else F.max)(c).alias(c) for c in PAIR_ENDS]
    sums = centred.mapInPandas(pair_sums, schema).groupBy("column_a", "column_b").agg(*[F.sum(c).alias(c) for c in PAIR_SUMS], *ends)
    both = F.expr("try_divide(p - sa * sb / n, sqrt(qa - sa * sa / n) * sqrt(qb - sb * sb / n))")
    varies = (F.col("n") >= 2) & (F.col("high_a") > F.col("low_a")) & (F.col("high_b") > F.col("low_b"))
    found = sums.select("column_a", "column_b", F.when(varies, nan_to_null(both)).alias("pearson"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    # Without rows there are no sums.
    listed = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    return listed.join(F.broadcast(found), ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.when(F.col("pearson").isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), "pearson"))).alias("pearson")
    )


def _theil_u(ct: DataFrame, src: str, tgt: str):
    """Theil's U of ``tgt`` given ``src`` from a contingency table (src, tgt,
    n): (H(tgt) - H(tgt | src)) / H(tgt), natural logs; None if H(tgt) = 0."""
    total = ct.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return None
    t_marg = ct.groupBy(tgt).agg(F.sum("n").alias("nt"))
    s_marg = ct.groupBy(src).agg(F.sum("n").alias("ns"))
    h_t = t_marg.agg(F.sum(-(F.col("nt") / total) * F.log(F.col("nt") / total))).first()[0]
    h_ts = (
        ct.join(s_marg, src)
        .agg(F.sum(-(F.col("n") / total) * F.log(F.col("n") / F.col("ns"))))
        .first()[0]
    )
    if not h_t:
        return None
    return (h_t - h_ts) / h_t


def categorical_associations(
    df: DataFrame, category: str, label: str, numeric_targets: list[str]
) -> DataFrame:
    """Uncertainty coefficients between ``category`` and ``label`` in both
    directions, and correlation ratios of ``category`` with each numeric
    target, each over the rows where both values are present.

    Only per-category aggregates (one row per category) are combined; the
    few resulting numbers are assembled into the result table."""
    spark = df.sparkSession
    lab = _valid(label) if is_numeric(df, label) else F.col(label)
    ct = (
        df.select(F.col(category).alias("s"), lab.alias("t"))
        .filter(F.col("s").isNotNull() & F.col("t").isNotNull())
        .groupBy("s", "t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = [
        (category, label, "uncertainty", _theil_u(ct, "s", "t")),
        (label, category, "uncertainty", _theil_u(ct, "t", "s")),
    ]
    if numeric_targets:
        keyed = df.filter(F.col(category).isNotNull())
        vals = [_valid(x).alias(f"_x{i}") for i, x in enumerate(numeric_targets)]
        sub = keyed.select(F.col(category).alias("g"), *vals)
        idx = range(len(numeric_targets))
        glob = sub.agg(
            *[F.count(f"_x{i}").alias(f"n{i}") for i in idx],
            *[F.avg(f"_x{i}").alias(f"m{i}") for i in idx],
            *[F.var_pop(f"_x{i}").alias(f"v{i}") for i in idx],
        ).first()
        groups = sub.groupBy("g").agg(
            *[F.count(f"_x{i}").alias(f"ng{i}") for i in idx],
            *[F.avg(f"_x{i}").alias(f"mg{i}") for i in idx],
        )
        between = groups.agg(
            *[
                F.sum(F.col(f"ng{i}") * F.pow(F.col(f"mg{i}") - F.lit(glob[f"m{i}"]), 2)).alias(f"b{i}")
                if glob[f"m{i}"] is not None
                else F.lit(None).alias(f"b{i}")
                for i in idx
            ]
        ).first()
        for i, x in enumerate(numeric_targets):
            n, vp, b = glob[f"n{i}"], glob[f"v{i}"], between[f"b{i}"]
            total_ss = (vp or 0.0) * n
            value = math.sqrt(max(b / total_ss, 0.0)) if n and total_ss and b is not None else None
            rows.append((category, x, "correlation_ratio", value))
    return spark.createDataFrame(rows, "source string, target string, measure string, value double")
