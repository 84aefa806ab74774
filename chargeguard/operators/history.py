"""Per-card and per-card-merchant history features in one pass.

The nine features describe each transaction against the earlier transactions
of the same card (and of the same card at the same merchant), in feed order,
which is ``txn_id`` order:

* ``time_between_transactions`` / ``..._by_merchant``: seconds since the
  previous transaction of the card (of the card-merchant pair);
* ``running_mean_Amount_by_merchant`` / ``running_std_Amount_by_merchant``:
  expanding mean and sample deviation of the pair's amounts, current row
  included;
* ``is_anormal_amount``: 1 if the amount exceeds mean + k * deviation of the
  pair's strictly earlier amounts;
* ``times_using_same_merchant``: one-based position in the pair's history;
* ``num_transactions_by_cc``: the card's total count, or its running count;
* ``distance_between_transactions`` / ``..._by_merchant``: km from the place
  of the previous transaction of the card (of the pair).

Plan.  One exchange hash-partitions the rows by ``(card, chunk)``; the card
window and the card-merchant window both run on it (two sorts, no further
exchange), and replays are dropped inside the same partitions.  ``chunk`` is 0
for ordinary cards.  A card with more than ``chunk_rows`` rows (a fleet card
can hold a tenth of the feed or more) is cut into ``txn_id`` ranges, so its
history is spread over many tasks instead of one.  Each chunk then needs the
state at the end of the previous chunks: last row, counts and amount moments,
per card and per card-merchant pair.  That state comes from a small
aggregate of the hot rows, accumulated over the chunks with a window on the
chunk summary, and is joined back on ``(card, chunk)`` and, for pairs, the
merchant.  The state that earlier rows left behind, where only later ones are
given, joins in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeguard.functions.geodesic import geodesic_km
from chargeguard.session import materialize, run_dir, scratch_dir
from chargeguard.sources.transactions import TRANSACTION_COLUMNS

CARD = "credit_card_number"
MERCHANT = "merchant"
ORDER = "txn_id"

FEATURE_COLUMNS = [
    "time_between_transactions",
    "time_between_transactions_by_merchant",
    "running_mean_Amount_by_merchant",
    "running_std_Amount_by_merchant",
    "is_anormal_amount",
    "times_using_same_merchant",
    "num_transactions_by_cc",
    "distance_between_transactions",
    "distance_between_transactions_by_merchant",
]

# What a row leaves behind for the pair's next rows, and the mean and deviation
# that its own amount was compared with.
STATE_COLUMNS = ["amount_n", "amount_mean", "amount_m2", "amount_min", "amount_max", "baseline_mean", "baseline_std"]

# A card with more rows than this is split into txn_id-range chunks.  The windows
# take close to 1 KB of memory a row, and several chunks can meet in one task.
DEFAULT_CHUNK_ROWS = 100_000
# Rows of one task, on average.
TASK_ROWS = 250_000
# The hot-card table is broadcast when it has at most this many rows.  It has
# fewer than (rows / chunk_rows) rows by construction.
HOT_BROADCAST_ROWS = 200_000


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to tasks of about TASK_ROWS rows at most.

    Only a stated number of partitions is kept: Spark merges others until
    there is one a core, and those grow with the table."""
    tasks = -(-rows.count() // TASK_ROWS)
    if tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def _hot_cards(rows: DataFrame, chunk_rows: int) -> DataFrame | None:
    """Cards with more than ``chunk_rows`` stored rows and their chunk count.

    Returns None when no card is hot.  The table has fewer than
    rows / chunk_rows entries; it is computed once and, when at most
    HOT_BROADCAST_ROWS long, rebuilt from its collected rows for broadcast,
    so later branches of the plan do not recompute it."""
    stats = (
        rows.groupBy(CARD)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(ORDER).alias("_lo"),
            F.max(ORDER).alias("_hi"),
        )
        .filter(F.col("_n") > chunk_rows)
        .select(
            CARD,
            "_lo",
            "_hi",
            F.ceil(F.col("_n") / F.lit(chunk_rows)).cast("long").alias("_chunks"),
        )
    )
    found = stats.limit(HOT_BROADCAST_ROWS + 1).collect()
    if not found:
        return None
    if len(found) <= HOT_BROADCAST_ROWS:
        return F.broadcast(rows.sparkSession.createDataFrame(found, stats.schema))
    return materialize(stats, run_dir(rows.sparkSession, "hot-cards"))


def _chunk_expr() -> Column:
    width = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double") / F.col("_chunks")
    idx = F.floor((F.col(ORDER) - F.col("_lo")).cast("double") / width).cast("long")
    return F.when(F.col("_chunks").isNull(), F.lit(0).cast("long")).otherwise(
        F.least(idx, F.col("_chunks") - 1)
    )


def chunk_by_card(rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS):
    """Add ``_chunk`` (0 for ordinary cards, a txn_id-range index for cards
    with more than ``chunk_rows`` rows) and ``_hot``.  Returns the rows and
    the hot-card table (None when no card is hot).  ``rows`` has a non-null
    card."""
    cols = rows.columns
    hot = _hot_cards(rows, chunk_rows)
    if hot is None:
        return rows.select(*cols, F.lit(0).cast("long").alias("_chunk"), F.lit(False).alias("_hot")), None
    chunked = rows.join(hot, CARD, "left").select(
        *cols, _chunk_expr().alias("_chunk"), F.col("_chunks").isNotNull().alias("_hot")
    )
    return chunked, hot


def _combine(n_a: Column, mean_a: Column, m2_a: Column, n_b: Column, mean_b: Column, m2_b: Column):
    """Merge two sets of (count, mean, M2) moments (Chan et al., 1979)."""
    na, nb = F.coalesce(n_a, F.lit(0)), F.coalesce(n_b, F.lit(0))
    n = na + nb
    delta = mean_b - mean_a
    mean = (
        F.when(na == 0, mean_b)
        .when(nb == 0, mean_a)
        .otherwise(mean_a + delta * nb / n)
    )
    m2 = (
        F.when(na == 0, m2_b)
        .when(nb == 0, m2_a)
        .otherwise(m2_a + m2_b + delta * delta * na * nb / n)
    )
    return n, mean, m2


def _within(mean: Column, least: Column, most: Column) -> Column:
    """The mean, kept inside the range of its values.

    A sum divided by a count can land just below amounts that are all equal;
    the next equal amount would then count as abnormal.
    """
    return F.when(mean.isNotNull(), F.least(F.greatest(mean, least), most))


def _sample_std(n: Column, m2: Column) -> Column:
    return F.when(n >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))


def _carry(dedup_hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State at the start of each hot chunk, per card and per card-merchant pair.

    Card level: the previous chunk's last row and the rows before the chunk,
    plus the card total.  Pair level, for pairs seen in the chunk: the pair's
    last row before it, and its row count, amount moments and range before it.
    """
    last = F.max_by(F.struct("timestamp", "latitude", "longitude"), F.col(ORDER))
    card_chunks = dedup_hot.groupBy(CARD, "_chunk").agg(last.alias("_last"), F.count(F.lit(1)).alias("_rows"))
    wc = Window.partitionBy(CARD).orderBy("_chunk")
    card_carry = card_chunks.select(
        CARD,
        "_chunk",
        F.lag("_last").over(wc).alias("c_prev"),
        F.coalesce(
            F.sum("_rows").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("c_before"),
        F.sum("_rows").over(Window.partitionBy(CARD)).alias("c_total"),
    )

    pair_chunks = (
        dedup_hot.filter(F.col(MERCHANT).isNotNull())
        .groupBy(CARD, MERCHANT, "_chunk")
        .agg(
            last.alias("_last"),
            F.count(F.lit(1)).alias("_rows"),
            F.count("Amount").alias("_n"),
            F.avg("Amount").alias("_mean"),
            (F.var_pop("Amount") * F.count("Amount")).alias("_m2"),
            F.min("Amount").alias("_min"),
            F.max("Amount").alias("_max"),
        )
    )
    wp = Window.partitionBy(CARD, MERCHANT).orderBy("_chunk")
    before = wp.rowsBetween(Window.unboundedPreceding, -1)
    # Moments of all earlier chunks: sums of counts and of shifted means give
    # the mean; the spread of chunk means around a pair-level shift (the
    # first chunk's mean) keeps the M2 sum free of cancellation.
    shift = F.first("_mean", ignorenulls=True).over(
        wp.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    pc = pair_chunks.select("*", shift.alias("_shift"))
    pc = pc.select(
        CARD,
        MERCHANT,
        "_chunk",
        F.lag("_last").over(wp).alias("p_prev"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("p_before"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("p_n"),
        F.sum(F.col("_n") * (F.col("_mean") - F.col("_shift"))).over(before).alias("_s1"),
        F.sum(F.col("_n") * F.pow(F.col("_mean") - F.col("_shift"), 2)).over(before).alias("_s2"),
        F.sum("_m2").over(before).alias("_m2s"),
        F.min("_min").over(before).alias("p_min"),
        F.max("_max").over(before).alias("p_max"),
        "_shift",
    )
    dm = F.try_divide(F.col("_s1"), F.col("p_n"))
    pair_carry = pc.select(
        CARD,
        MERCHANT,
        "_chunk",
        "p_prev",
        "p_before",
        "p_n",
        F.when(F.col("p_n") > 0, F.col("_shift") + dm).alias("p_mean"),
        F.when(F.col("p_n") > 0, F.col("_m2s") + F.col("_s2") - F.col("p_n") * dm * dm).alias("p_m2"),
        "p_min",
        "p_max",
    )
    return card_carry, pair_carry


def _found_once(carry: DataFrame) -> DataFrame:
    """``carry``, broadcast where it is small, so that the rows stay in their tasks."""
    found = materialize(carry, f"{scratch_dir(carry.sparkSession, 'carry')}/rows")
    return F.broadcast(found) if found.count() <= HOT_BROADCAST_ROWS else found


def state_after(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the last of each card's, and of each pair's, ``rows`` leaves behind.

    ``rows`` have running counts and the state columns."""
    last = F.max_by(F.struct(*rows.columns), F.col(ORDER)).alias("_last")
    place = F.struct("_last.timestamp", "_last.latitude", "_last.longitude")
    known = rows.filter(F.col(CARD).isNotNull())
    by_card = known.groupBy(CARD).agg(last).select(
        CARD, place.alias("e_c_prev"), F.col("_last.num_transactions_by_cc").alias("e_c_before")
    )
    by_pair = known.filter(F.col(MERCHANT).isNotNull()).groupBy(CARD, MERCHANT).agg(last).select(
        CARD,
        MERCHANT,
        place.alias("e_p_prev"),
        F.col("_last.times_using_same_merchant").alias("e_p_before"),
        *[F.col(f"_last.amount_{c}").alias(f"e_p_{c}") for c in ("n", "mean", "m2", "min", "max")],
    )
    return by_card, by_pair


def _join_earlier(df: DataFrame, earlier: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add the state left by earlier rows to what earlier chunks carry in."""
    by_card, by_pair = earlier
    joined = df.join(by_card, CARD, "left").join(by_pair, [CARD, MERCHANT], "left")
    n, mean, m2 = _combine(*[F.col(f"{side}p_{c}") for side in ("e_", "") for c in ("n", "mean", "m2")])

    def total(c: str) -> Column:
        return F.coalesce(F.col(f"e_{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))

    carried = {
        "c_prev": F.coalesce("c_prev", "e_c_prev"),
        "c_before": total("c_before"),
        "p_prev": F.coalesce("p_prev", "e_p_prev"),
        "p_before": total("p_before"),
        "p_n": n,
        "p_mean": mean,
        "p_m2": m2,
        "p_min": F.least("e_p_min", "p_min"),
        "p_max": F.greatest("e_p_max", "p_max"),
    }
    others = [c for c in df.columns if c not in carried]
    return joined.select(*others, *[value.alias(c) for c, value in carried.items()])


#: What earlier chunks carry in where no card has several.
_NO_CARRY = {
    "c_prev": "struct<timestamp: bigint, latitude: double, longitude: double>",
    "c_before": "long",
    "c_total": "long",
    "p_prev": "struct<timestamp: bigint, latitude: double, longitude: double>",
    "p_before": "long",
    "p_n": "long",
    "p_mean": "double",
    "p_m2": "double",
    "p_min": "double",
    "p_max": "double",
}


def history_features(
    transactions: DataFrame,
    k: float = 2.0,
    running_count: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    earlier: tuple[DataFrame, DataFrame] | None = None,
    with_state: bool = False,
) -> DataFrame:
    """One row per distinct ``txn_id`` with the input columns and the nine
    history features.

    ``transactions`` holds the eight transaction columns (NaN amounts already
    NULL); replays (rows repeating a ``txn_id``) may be present and count
    once.  ``k`` is the multiplier of the abnormal-amount flag.
    ``running_count`` gives the leak-free running count instead of the card's
    total in ``num_transactions_by_cc``.  ``earlier`` is the state that earlier
    rows left (see :func:`state_after`), so that they need not be given again;
    it goes with running counts.  ``with_state`` adds the state columns.
    """
    if earlier is not None and not running_count:
        raise ValueError("totals need all rows of a card")
    rows = transactions.select(*TRANSACTION_COLUMNS)
    known = rows.filter(F.col(CARD).isNotNull())
    chunked, hot = chunk_by_card(known, chunk_rows)

    # With no hot card the chunk is the constant 0; leaving it out of the keys
    # keeps one hash partitioning (by card) valid for every window below.
    keys = [CARD] if hot is None else [CARD, "_chunk"]
    parts = partition_by(chunked, *keys)
    w_dup = Window.partitionBy(*keys, ORDER).orderBy(ORDER)
    dedup = (
        parts.withColumn("_dup", F.row_number().over(w_dup))
        .filter(F.col("_dup") == 1)
        .drop("_dup")
    )

    wc = Window.partitionBy(*keys).orderBy(ORDER)
    wm = Window.partitionBy(*keys, MERCHANT).orderBy(ORDER)
    cum = wm.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = wm.rowsBetween(Window.unboundedPreceding, -1)
    amount = F.col("Amount")
    # Card window first: its sort order is the one the de-duplication left.
    by_card = dedup.select(
        *TRANSACTION_COLUMNS,
        "_chunk",
        F.row_number().over(wc).alias("_rn_c"),
        F.lag("timestamp").over(wc).alias("_pts_c"),
        F.lag("latitude").over(wc).alias("_plat_c"),
        F.lag("longitude").over(wc).alias("_plon_c"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_rows_c"),
    )
    local = by_card.select(
        "*",
        F.row_number().over(wm).alias("_rn_m"),
        F.lag("timestamp").over(wm).alias("_pts_m"),
        F.lag("latitude").over(wm).alias("_plat_m"),
        F.lag("longitude").over(wm).alias("_plon_m"),
        F.count(amount).over(cum).alias("_n_cum"),
        F.avg(amount).over(cum).alias("_mean_cum"),
        F.min(amount).over(cum).alias("_min_cum"),
        F.max(amount).over(cum).alias("_max_cum"),
        (F.var_pop(amount).over(cum) * F.count(amount).over(cum)).alias("_m2_cum"),
        F.stddev_samp(amount).over(cum).alias("_std_cum"),
        F.count(amount).over(prev).alias("_n_prev"),
        F.avg(amount).over(prev).alias("_mean_prev"),
        F.min(amount).over(prev).alias("_min_prev"),
        F.max(amount).over(prev).alias("_max_prev"),
        (F.var_pop(amount).over(prev) * F.count(amount).over(prev)).alias("_m2_prev"),
        F.stddev_samp(amount).over(prev).alias("_std_prev"),
    )

    if hot is None:
        carried = local
        if earlier is not None:
            none = [F.lit(None).cast(t).alias(c) for c, t in _NO_CARRY.items()]
            carried = _join_earlier(local.select("*", *none), earlier)
        feats = _finish(carried, earlier is not None, k, running_count, with_state)
    else:
        # Only hot cards' rows feed the carry; the filter reaches the scan side,
        # so this branch reads the pruned columns and shuffles hot rows only.
        by_card_chunk, by_pair_chunk = map(_found_once, _carry(dedup.filter(F.col("_hot"))))
        carried = local.join(by_card_chunk, [CARD, "_chunk"], "left").join(by_pair_chunk, [CARD, MERCHANT, "_chunk"], "left")
        if earlier is not None:
            carried = _join_earlier(carried, earlier)
        feats = _finish(carried, True, k, running_count, with_state)

    # Rows without a card have no history: NULL features, 0 flag and distances.
    unknown = (
        rows.filter(F.col(CARD).isNull())
        .dropDuplicates([ORDER])
        .select(
            *TRANSACTION_COLUMNS,
            *[_no_history(name).alias(name) for name in FEATURE_COLUMNS + (STATE_COLUMNS if with_state else [])],
        )
    )
    return feats.unionByName(unknown)


def _no_history(name: str) -> Column:
    if name == "is_anormal_amount":
        return F.lit(0).cast("int")
    if name.startswith("distance"):
        return F.lit(0.0)
    if name in ("times_using_same_merchant", "num_transactions_by_cc", "amount_n"):
        return F.lit(None).cast("long")
    return F.lit(None).cast("double")


def _finish(df: DataFrame, with_carry: bool, k: float, running_count: bool, with_state: bool) -> DataFrame:
    """Combine in-chunk window values with the carried state."""
    has_m = F.col(MERCHANT).isNotNull()
    if with_carry:
        first_c = F.col("_rn_c") == 1
        prev_c = F.col("c_prev")
        pts_c = F.when(first_c, prev_c["timestamp"]).otherwise(F.col("_pts_c"))
        plat_c = F.when(first_c, prev_c["latitude"]).otherwise(F.col("_plat_c"))
        plon_c = F.when(first_c, prev_c["longitude"]).otherwise(F.col("_plon_c"))
        has_prev_c = (~first_c) | prev_c.isNotNull()
        before_c = F.coalesce(F.col("c_before"), F.lit(0))
        total = F.coalesce(F.col("c_total"), F.col("_rows_c"))

        first_m = F.col("_rn_m") == 1
        pts_m = F.when(first_m, F.col("p_prev")["timestamp"]).otherwise(F.col("_pts_m"))
        plat_m = F.when(first_m, F.col("p_prev")["latitude"]).otherwise(F.col("_plat_m"))
        plon_m = F.when(first_m, F.col("p_prev")["longitude"]).otherwise(F.col("_plon_m"))
        has_prev_m = (~first_m) | F.col("p_prev").isNotNull()
        before_m = F.coalesce(F.col("p_before"), F.lit(0))
        n_c, mean_c, m2_c = _combine(
            F.col("p_n"), F.col("p_mean"), F.col("p_m2"), F.col("_n_cum"), F.col("_mean_cum"), F.col("_m2_cum")
        )
        n_p, mean_p, m2_p = _combine(
            F.col("p_n"), F.col("p_mean"), F.col("p_m2"), F.col("_n_prev"), F.col("_mean_prev"), F.col("_m2_prev")
        )
        carried = F.coalesce(F.col("p_n"), F.lit(0)) > 0
        least, most = F.least(F.col("p_min"), F.col("_min_cum")), F.greatest(F.col("p_max"), F.col("_max_cum"))
        run_mean = _within(F.when(n_c > 0, mean_c), least, most)
        run_std = F.when(carried, _sample_std(n_c, m2_c)).otherwise(F.col("_std_cum"))
        prev_mean = _within(
            mean_p, F.least(F.col("p_min"), F.col("_min_prev")), F.greatest(F.col("p_max"), F.col("_max_prev"))
        )
        prev_std = F.when(carried, _sample_std(n_p, m2_p)).otherwise(F.col("_std_prev"))
        prev_n = n_p
    else:
        pts_c, plat_c, plon_c = F.col("_pts_c"), F.col("_plat_c"), F.col("_plon_c")
        has_prev_c = F.col("_rn_c") > 1
        before_c = F.lit(0)
        total = F.col("_rows_c")
        pts_m, plat_m, plon_m = F.col("_pts_m"), F.col("_plat_m"), F.col("_plon_m")
        has_prev_m = F.col("_rn_m") > 1
        before_m = F.lit(0)
        n_c, m2_c, least, most = F.col("_n_cum"), F.col("_m2_cum"), F.col("_min_cum"), F.col("_max_cum")
        run_mean = _within(F.col("_mean_cum"), F.col("_min_cum"), F.col("_max_cum"))
        run_std = F.col("_std_cum")
        prev_mean = _within(F.col("_mean_prev"), F.col("_min_prev"), F.col("_max_prev"))
        prev_std, prev_n = F.col("_std_prev"), F.col("_n_prev")

    def distance(has_prev: Column, plat: Column, plon: Column) -> Column:
        prev_missing = (~has_prev) | plat.isNull() | plon.isNull()
        return F.when(prev_missing, F.lit(0.0)).otherwise(
            geodesic_km(plat, plon, F.col("latitude"), F.col("longitude"))
        )

    abnormal = (
        has_m
        & F.col("Amount").isNotNull()
        & (prev_n >= 2)
        & (F.col("Amount") > prev_mean + F.lit(k) * prev_std)
    )
    count_col = (F.col("_rn_c") + before_c) if running_count else total
    compared = has_m & (prev_n >= 2)
    state = [n_c.cast("long"), run_mean, m2_c, least, most, F.when(compared, prev_mean), F.when(compared, prev_std)]
    return df.select(
        *TRANSACTION_COLUMNS,
        (F.col("timestamp") - pts_c).cast("double").alias("time_between_transactions"),
        F.when(has_m, (F.col("timestamp") - pts_m).cast("double")).alias(
            "time_between_transactions_by_merchant"
        ),
        F.when(has_m, run_mean).alias("running_mean_Amount_by_merchant"),
        F.when(has_m, run_std).alias("running_std_Amount_by_merchant"),
        F.coalesce(abnormal, F.lit(False)).cast("int").alias("is_anormal_amount"),
        F.when(has_m, (F.col("_rn_m") + before_m).cast("long")).alias("times_using_same_merchant"),
        count_col.cast("long").alias("num_transactions_by_cc"),
        distance(has_prev_c, plat_c, plon_c).alias("distance_between_transactions"),
        F.when(has_m, distance(has_prev_m, plat_m, plon_m))
        .otherwise(F.lit(0.0))
        .alias("distance_between_transactions_by_merchant"),
        *([F.when(has_m, c).alias(name) for name, c in zip(STATE_COLUMNS, state)] if with_state else []),
    )
