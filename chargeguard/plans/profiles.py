"""Profiling jobs: what the exploratory charts and profile pages show, as
tables.

Jobs on the raw table use every stored row (replays included) unless they
say otherwise; jobs on the train split use the train rows of the feature
build (:func:`chargeguard.plans.build.build_features`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.operators import profiling as P
from chargeguard.operators.history import FEATURE_COLUMNS
from chargeguard.plans.build import BUILD_COLUMNS, build_features, distinct_transactions
from chargeguard.plans.features import DISTINCT_TRANSACTIONS_SQL, transactions
from chargeguard.session import materialize, run_dir

GROUPS = ["merchant", "Class"]
NUMERIC_FEATURES = FEATURE_COLUMNS + ["transformed_merchant"]
CORRELATION_COLUMNS = ["timestamp", "Amount", "latitude", "longitude", "Class"] + NUMERIC_FEATURES
ASSOCIATION_TARGETS = ["Amount", "timestamp", "latitude", "longitude"] + NUMERIC_FEATURES
FREQUENT_COLUMNS = ["merchant", "credit_card_number", "Class"]
HISTOGRAM_COLUMNS = ["Amount", "latitude", "longitude", "timestamp"]


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(spark, data_dir).train()


def _bins(spark: SparkSession, data_dir: str, column: str, q: int, approx: bool) -> DataFrame:
    tx = materialize(
        distinct_transactions(spark, data_dir).select("txn_id", column), run_dir(spark, "bins-input")
    )
    edges = P.quantile_edges(tx, column, q, approx=approx)
    return P.assign_bins(tx, column, edges).select("txn_id", "bin", "lower", "upper")


def quantile_bins(spark: SparkSession, data_dir: str, column: str = "Amount", q: int = 5) -> DataFrame:
    """Equal-frequency bins with interpolated, merged edges per transaction."""
    return _bins(spark, data_dir, column, q, approx=False)


def approx_quantile_bins(spark: SparkSession, data_dir: str, column: str = "Amount", q: int = 5) -> DataFrame:
    """Like quantile_bins with sketch-based (approximate-rank) edges."""
    return _bins(spark, data_dir, column, q, approx=True)


def class_share_by_bin(spark: SparkSession, data_dir: str, column: str = "Amount", bins: int = 5) -> DataFrame:
    return P.class_share_by_bin(_train(spark, data_dir), column, bins)


def violin_stats_by_merchant(spark: SparkSession, data_dir: str, column: str = "Amount") -> DataFrame:
    return P.violin_stats(_train(spark, data_dir), column, GROUPS)


def approx_violin_stats(spark: SparkSession, data_dir: str, column: str = "Amount") -> DataFrame:
    return P.violin_stats(_train(spark, data_dir), column, GROUPS, approx=True)


def violin_time_gap_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.violin_stats(_train(spark, data_dir), "time_between_transactions", GROUPS)


def violin_distance_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.violin_stats(_train(spark, data_dir), "distance_between_transactions", GROUPS)


def density_by_merchant_class(spark: SparkSession, data_dir: str, column: str = "Amount") -> DataFrame:
    return P.kernel_density(_train(spark, data_dir), column, GROUPS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_profile(transactions(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_profile(transactions(spark, data_dir), approx=True)


def train_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_profile(_train(spark, data_dir).select(*BUILD_COLUMNS))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.frequent_values(transactions(spark, data_dir), FREQUENT_COLUMNS, 10)


def equal_width_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.equal_width_histograms(transactions(spark, data_dir), HISTOGRAM_COLUMNS, 10)


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pearson_pairs(_train(spark, data_dir), CORRELATION_COLUMNS)


def categorical_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.categorical_associations(_train(spark, data_dir), "merchant", "Class", ASSOCIATION_TARGETS)


def eda_profile_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the raw table and the train feature table: column profiles,
    frequent values, histograms, correlations and associations are written
    as Parquet tables under ``out_dir``; the two column profiles are
    returned, labelled by table."""
    out = out_dir or run_dir(spark, "eda-profile")
    raw = transactions(spark, data_dir)
    train = build_features(spark, data_dir).train().select(*BUILD_COLUMNS)
    P.frequent_values(raw, FREQUENT_COLUMNS, 10).write.mode("overwrite").parquet(f"{out}/frequent_values")
    P.equal_width_histograms(raw, HISTOGRAM_COLUMNS, 10).write.mode("overwrite").parquet(f"{out}/histograms")
    P.pearson_pairs(train, CORRELATION_COLUMNS).write.mode("overwrite").parquet(f"{out}/correlations")
    P.categorical_associations(train, "merchant", "Class", ASSOCIATION_TARGETS).write.mode("overwrite").parquet(
        f"{out}/associations"
    )
    profiles = P.column_profile(raw).select(F.lit("card_transactions").alias("table"), "*").unionByName(
        P.column_profile(train).select(F.lit("train_features").alias("table"), "*")
    )
    return materialize(profiles, f"{out}/column_profiles")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

QUANTILE_BINS_SQL = f"""
WITH t AS ({DISTINCT_TRANSACTIONS_SQL}),
e AS (SELECT list_sort(list_distinct(quantile_cont(Amount, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
      FROM t WHERE Amount IS NOT NULL),
b AS (SELECT t.txn_id, t.Amount, e.edges,
        least(len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < t.Amount)), greatest(len(e.edges) - 2, 0)) AS bin
      FROM t, e)
SELECT txn_id,
  CASE WHEN Amount IS NOT NULL THEN CAST(bin AS INTEGER) END AS bin,
  CASE WHEN Amount IS NOT NULL THEN edges[bin + 1] END AS lower,
  CASE WHEN Amount IS NOT NULL THEN edges[least(bin + 2, len(edges))] END AS upper
FROM b
"""


def _train_sql() -> str:
    from chargeguard.plans.build import FRAUD_FEATURE_BUILD_SQL

    return f"SELECT * FROM ({FRAUD_FEATURE_BUILD_SQL}) WHERE split = 'train'"


_TRAIN_SQL = _train_sql()

CLASS_SHARE_BY_BIN_SQL = f"""
WITH t AS ({_TRAIN_SQL}),
e AS (SELECT list_sort(list_distinct(quantile_cont(Amount, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
      FROM t WHERE Amount IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE Class = 1) AS nf, count(*) FILTER (WHERE Class = 0) AS nl FROM t),
bins AS (SELECT CAST(i AS INTEGER) AS bin, edges[i + 1] AS lower, edges[i + 2] AS upper
         FROM e, range(0, len(edges) - 1) r(i)),
b AS (SELECT t.Class, least(len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < t.Amount)),
                            greatest(len(e.edges) - 2, 0)) AS bin
      FROM t, e WHERE t.Amount IS NOT NULL)
SELECT bins.bin, bins.lower, bins.upper,
  CASE WHEN nf > 0 THEN 100.0 * (SELECT count(*) FROM b WHERE b.bin = bins.bin AND Class = 1) / nf END
    AS fraud_users,
  CASE WHEN nl > 0 THEN 100.0 * (SELECT count(*) FROM b WHERE b.bin = bins.bin AND Class = 0) / nl END
    AS no_fraud_users
FROM bins, tot
"""


def violin_sql(column: str) -> str:
    return f"""
WITH t AS (SELECT merchant, Class, {column} AS v FROM ({_TRAIN_SQL})
           WHERE merchant IS NOT NULL AND Class IS NOT NULL AND {column} IS NOT NULL AND NOT isnan({column})),
q AS (SELECT merchant, Class, count(*) AS n, min(v) AS mn, max(v) AS mx,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM t GROUP BY merchant, Class)
SELECT q.merchant, q.Class, q.n, q.mn AS min,
  (SELECT min(v) FROM t WHERE t.merchant = q.merchant AND t.Class = q.Class AND v >= q1 - 1.5 * (q3 - q1))
    AS whisker_low,
  q1, median, q3,
  (SELECT max(v) FROM t WHERE t.merchant = q.merchant AND t.Class = q.Class AND v <= q3 + 1.5 * (q3 - q1))
    AS whisker_high,
  q.mx AS max
FROM q
"""


VIOLIN_STATS_BY_MERCHANT_SQL = violin_sql("Amount")
VIOLIN_TIME_GAP_BY_MERCHANT_SQL = violin_sql("time_between_transactions")
VIOLIN_DISTANCE_BY_MERCHANT_SQL = violin_sql("distance_between_transactions")

DENSITY_BY_MERCHANT_CLASS_SQL = f"""
WITH t AS (SELECT merchant, Class, Amount AS v FROM ({_TRAIN_SQL})
           WHERE merchant IS NOT NULL AND Class IS NOT NULL AND Amount IS NOT NULL),
g AS (SELECT merchant, Class, count(*) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx
      FROM t GROUP BY merchant, Class HAVING count(*) >= 2 AND stddev_samp(v) > 0),
b AS (SELECT *, s * pow(n, -0.2) AS bw FROM g),
grid AS (SELECT merchant, Class, n, bw, CAST(i AS INTEGER) AS point,
           (mn - 2 * bw) + i * ((mx + 2 * bw) - (mn - 2 * bw)) / 99 AS x
         FROM b, range(0, 100) r(i))
SELECT grid.merchant, grid.Class, point, x,
  sum(exp(-0.5 * pow((x - t.v) / bw, 2)) / (bw * sqrt(2 * pi()))) / any_value(n) AS density
FROM grid JOIN t ON grid.merchant = t.merchant AND grid.Class = t.Class
GROUP BY grid.merchant, grid.Class, point, x
"""


def profile_sql(source: str, columns: list[tuple[str, bool]]) -> str:
    """Column profile of ``source``; ``columns`` are (name, numeric)."""
    parts = []
    for name, numeric in columns:
        v = f'CAST("{name}" AS DOUBLE)' if numeric else f'"{name}"'
        valid = f"CASE WHEN NOT isnan({v}) THEN {v} END" if numeric else v
        if numeric:
            stats = f"""
  count(*) FILTER (WHERE x = 0) AS zeros, min(x) AS mn, max(x) AS mx, avg(x) AS mean, stddev_samp(x) AS std,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
  avg(pow(x - m, 2)) AS m2, avg(pow(x - m, 3)) AS m3, avg(pow(x - m, 4)) AS m4"""
        else:
            stats = """
  NULL::BIGINT AS zeros, NULL::DOUBLE AS mn, NULL::DOUBLE AS mx, NULL::DOUBLE AS mean, NULL::DOUBLE AS std,
  NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75,
  NULL::DOUBLE AS m2, NULL::DOUBLE AS m3, NULL::DOUBLE AS m4"""
        parts.append(
            f"""
SELECT '{name}' AS "column", count(x) AS present, count(*) - count(x) AS missing,
  count(DISTINCT x) AS "distinct", {stats}, any_value(m) IS NULL AS unused
FROM (SELECT x, {"avg(x) OVER ()" if numeric else "NULL"} AS m FROM (SELECT {valid} AS x FROM {source})) v"""
        )
    body = "\nUNION ALL\n".join(parts)
    cols = ", ".join(f'"{n}"' for n, _ in columns)
    return f"""
WITH s AS ({body}),
d AS (SELECT coalesce(sum(c - 1), 0) AS dups, sum(c) AS total
      FROM (SELECT count(*) AS c FROM {source} GROUP BY {cols}))
SELECT "column", present, missing, "distinct", CAST(zeros AS BIGINT) AS zeros,
  mn AS min, mx AS max, mean, std, q25, q50, q75,
  CASE WHEN mn IS NULL OR present < 3 THEN NULL WHEN std = 0 THEN 0.0
       ELSE sqrt(present * (present - 1)) / (present - 2) * m3 / pow(m2, 1.5) END AS skewness,
  CASE WHEN mn IS NULL OR present < 4 THEN NULL WHEN std = 0 THEN 0.0
       ELSE ((present + 1) * (m4 / pow(m2, 2) - 3) + 6) * (present - 1) / ((present - 2) * (present - 3)) END
    AS kurtosis,
  CAST((SELECT total FROM d) AS BIGINT) AS table_rows, CAST((SELECT dups FROM d) AS BIGINT) AS duplicate_rows
FROM s
"""


def _source_view(sql: str) -> str:
    return f"({sql})"


_RAW_COLUMNS = [
    ("txn_id", True),
    ("credit_card_number", True),
    ("merchant", False),
    ("timestamp", True),
    ("Amount", True),
    ("latitude", True),
    ("longitude", True),
    ("Class", True),
]
COLUMN_PROFILE_SQL = profile_sql("card_transactions", _RAW_COLUMNS)
TRAIN_SET_PROFILE_SQL = profile_sql(
    _source_view(_TRAIN_SQL),
    [(c, c not in ("merchant", "split")) for c in BUILD_COLUMNS],
)

FREQUENT_VALUES_SQL = """
WITH v AS (
  SELECT 'merchant' AS "column", merchant AS value, NULL::DOUBLE AS num FROM card_transactions WHERE merchant IS NOT NULL
  UNION ALL SELECT 'credit_card_number', CAST(credit_card_number AS VARCHAR), credit_card_number
    FROM card_transactions WHERE credit_card_number IS NOT NULL
  UNION ALL SELECT 'Class', CAST(Class AS VARCHAR), Class FROM card_transactions WHERE Class IS NOT NULL
),
c AS (SELECT "column", value, any_value(num) AS num, count(*) AS cnt FROM v GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY cnt DESC, num ASC NULLS LAST, value COLLATE C ASC)
      AS rk FROM c)
SELECT "column", CAST(rk AS INTEGER) AS rank, value, cnt AS count,
  cnt / (SELECT count(*) FROM card_transactions) AS share
FROM r WHERE rk <= 10
"""


def _hist_part(col: str) -> str:
    v = f'CASE WHEN NOT isnan(CAST("{col}" AS DOUBLE)) THEN CAST("{col}" AS DOUBLE) END'
    return f"""
SELECT '{col}' AS "column", CAST(i AS INTEGER) AS bin, lo + i * w AS lower, lo + (i + 1) * w AS upper,
  (SELECT count(*) FROM (SELECT {v} AS x FROM card_transactions) q
   WHERE x IS NOT NULL AND ((w = 0 AND i = 0) OR (w > 0 AND x >= lo + i * w
     AND (x < lo + (i + 1) * w OR (i = 9 AND x <= hi))))) AS count
FROM (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w
      FROM (SELECT {v} AS x FROM card_transactions)) m, range(0, 10) r(i)"""


EQUAL_WIDTH_HISTOGRAMS_SQL = "\nUNION ALL\n".join(_hist_part(c) for c in HISTOGRAM_COLUMNS)


def _corr_sql() -> str:
    names = sorted(CORRELATION_COLUMNS)
    parts = []
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            parts.append(
                f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN greatest(-1.0, least(1.0, corr(x, y))) END AS pearson
FROM (SELECT CAST("{a}" AS DOUBLE) AS x, CAST("{b}" AS DOUBLE) AS y FROM t) p
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)"""
            )
    return f"WITH t AS ({_TRAIN_SQL})\n" + "\nUNION ALL\n".join(parts)


NUMERIC_CORRELATIONS_SQL = _corr_sql()


def _assoc_sql() -> str:
    ratios = []
    for x in ASSOCIATION_TARGETS:
        px = f"""(SELECT merchant AS g, CAST("{x}" AS DOUBLE) AS v FROM t
        WHERE merchant IS NOT NULL AND "{x}" IS NOT NULL AND NOT isnan(CAST("{x}" AS DOUBLE)))"""
        ratios.append(
            f"""SELECT 'merchant' AS source, '{x}' AS target, 'correlation_ratio' AS measure,
  CASE WHEN tss > 0 THEN sqrt(bss / tss) END AS value
FROM (SELECT sum(ng * pow(mg - m, 2)) AS bss
      FROM (SELECT g, count(*) AS ng, avg(v) AS mg FROM {px} GROUP BY g), (SELECT avg(v) AS m FROM {px})) b,
     (SELECT sum(pow(v - m, 2)) AS tss FROM {px}, (SELECT avg(v) AS m FROM {px})) c"""
        )
    return f"""
WITH t AS ({_TRAIN_SQL}),
ct AS (SELECT merchant AS s, Class AS c, count(*) AS k FROM t
       WHERE merchant IS NOT NULL AND Class IS NOT NULL GROUP BY merchant, Class),
tot AS (SELECT sum(k) AS tn FROM ct),
hc AS (SELECT -sum(kc / tn * ln(kc / tn)) AS h FROM (SELECT c, sum(k) AS kc FROM ct GROUP BY c), tot),
hs AS (SELECT -sum(ks / tn * ln(ks / tn)) AS h FROM (SELECT s, sum(k) AS ks FROM ct GROUP BY s), tot),
hc_s AS (SELECT -sum(k / tn * ln(k / ks)) AS h FROM ct JOIN (SELECT s, sum(k) AS ks FROM ct GROUP BY s) USING (s), tot),
hs_c AS (SELECT -sum(k / tn * ln(k / kc)) AS h FROM ct JOIN (SELECT c, sum(k) AS kc FROM ct GROUP BY c) USING (c), tot)
SELECT 'merchant' AS source, 'Class' AS target, 'uncertainty' AS measure,
  CASE WHEN hc.h > 0 THEN (hc.h - hc_s.h) / hc.h END AS value FROM hc, hc_s
UNION ALL
SELECT 'Class', 'merchant', 'uncertainty', CASE WHEN hs.h > 0 THEN (hs.h - hs_c.h) / hs.h END FROM hs, hs_c
UNION ALL
""" + "\nUNION ALL\n".join(ratios)


CATEGORICAL_ASSOCIATIONS_SQL = _assoc_sql()
