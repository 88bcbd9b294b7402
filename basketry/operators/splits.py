"""Train/test splits and seeded samples of purchase lines.

All splits work on invoice lines, so one customer-item pair can fall on both
sides. Per-customer ranks are computed in salted sub-groups with per-group
offsets, so the heaviest customer is spread over many tasks; hash-ordered global
ranks use hash buckets and a table of bucket offsets whose size is the bucket
count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.hashing import seeded_hash, unit_interval, with_copy_index
from basketry.functions.joins import broadcast_if_small
from basketry.operators.interactions import EVENT_COLUMNS, PURCHASES_CTE, filter_min_interactions
from basketry.sources.sinks import written_once

TIME_SPLIT_SQL = f"""
WITH {PURCHASES_CTE},
ts AS (SELECT epoch_us(invoice_date) AS us FROM purchases),
n AS (SELECT count(*) AS n FROM ts),
ordered AS (SELECT us, row_number() OVER (ORDER BY us) - 1 AS pos FROM ts),
pick AS (
  SELECT (SELECT us FROM ordered WHERE pos = (4 * (n - 1)) // 5) AS lo,
         (SELECT us FROM ordered WHERE pos = least((4 * (n - 1)) // 5 + 1, n - 1)) AS hi,
         (4 * (n - 1)) % 5 AS rem
  FROM n
),
cut AS (SELECT make_timestamp(lo + ((rem * (hi - lo) + 4) // 5)) AS cutoff FROM pick),
sided AS (
  SELECT p.*, CASE WHEN invoice_date < cutoff THEN 'train' ELSE 'test' END AS side, cutoff
  FROM purchases p, cut
),
tr AS (SELECT * FROM sided WHERE side = 'train')
SELECT customer_id, stock_code, quantity, invoice_date, side, CAST(cutoff AS TIMESTAMP) AS cutoff
FROM sided
WHERE side = 'train'
   OR (customer_id IN (SELECT customer_id FROM tr) AND stock_code IN (SELECT stock_code FROM tr))
"""

SPLIT_STATS_SQL = f"""
WITH split AS ({TIME_SPLIT_SQL})
SELECT side, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT customer_id) AS BIGINT) AS users,
       CAST(count(DISTINCT stock_code) AS BIGINT) AS items,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM split) AS ratio
FROM split GROUP BY side
"""

LEAVE_LAST_OUT_SQL = f"""
WITH {PURCHASES_CTE},
elig AS (SELECT * FROM purchases
         WHERE customer_id IN (SELECT customer_id FROM purchases GROUP BY 1 HAVING count(*) >= 2)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY invoice_date DESC, stock_code, quantity) AS rn
  FROM elig
)
SELECT customer_id, stock_code, quantity, invoice_date,
       CASE WHEN rn = 1 THEN 'test' ELSE 'train' END AS side
FROM ranked
"""


def time_cutoff(events: DataFrame, q: Fraction = Fraction(4, 5), max_broadcast_days: int = 1_000_000) -> DataFrame:
    """One row: the exact ``q`` quantile of line timestamps, interpolated, rounded up to 1 µs.

    Timestamps are counted per value, the counts are accumulated per calendar day
    (a window over one day's distinct timestamps) plus the offset of earlier days
    (a table with one row per day), so no task sorts all lines.
    """
    a, b = q.numerator, q.denominator
    counts = events.groupBy("invoice_date").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_day", F.to_date("invoice_date")
    )
    days = counts.groupBy("_day").agg(F.sum("_n").alias("_dn"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("_day", F.coalesce(F.sum("_dn").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_day").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.join(broadcast_if_small(offsets, max_broadcast_days), "_day").withColumn(
        "_cum", F.col("_off") + F.sum("_n").over(within)
    )
    n = counts.select(F.sum("_n")).scalar()
    k0 = F.floor(F.lit(a) * (n - 1) / F.lit(b))
    rem = F.lit(a) * (n - 1) - k0 * F.lit(b)
    k1 = F.when(rem > 0, k0 + 1).otherwise(k0)
    picked = cum.agg(
        F.min(F.when(F.col("_cum") > k0, F.col("invoice_date"))).alias("_lo"),
        F.min(F.when(F.col("_cum") > k1, F.col("invoice_date"))).alias("_hi"),
        F.first(rem).alias("_rem"),
    )
    return picked.selectExpr(
        f"timestampadd(MICROSECOND, CAST(ceil((_rem * timestampdiff(MICROSECOND, _lo, _hi)) / {b}) AS BIGINT), _lo)"
        " AS cutoff"
    )


def time_split(events: DataFrame, q: Fraction = Fraction(4, 5)) -> DataFrame:
    """Train before the cutoff, test at or after it; test rows of unseen users or items go."""
    events = written_once(events.select(*EVENT_COLUMNS), "events")
    cutoff = time_cutoff(events, q).scalar()
    sided = events.select(
        *EVENT_COLUMNS,
        F.when(F.col("invoice_date") < cutoff, F.lit("train")).otherwise(F.lit("test")).alias("side"),
        cutoff.alias("cutoff"),
    )
    train = sided.where(F.col("side") == "train")
    test = drop_cold_start(sided.where(F.col("side") == "test"), train)
    return train.unionByName(test)


def drop_cold_start(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test rows whose customer and whose item both occur in ``train`` (two semi-joins)."""
    return test.join(train.select("customer_id").distinct(), "customer_id", "left_semi").join(
        train.select("stock_code").distinct(), "stock_code", "left_semi"
    )


def split_stats(split: DataFrame) -> DataFrame:
    """Per side: lines, users, items and the side's share of all lines."""
    total = split.select(F.count(F.lit(1)).cast("double")).scalar()
    return split.groupBy("side").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("customer_id").cast("bigint").alias("users"),
        F.count_distinct("stock_code").cast("bigint").alias("items"),
        (F.count(F.lit(1)).cast("double") / total).alias("ratio"),
    )


def _buckets_for(df: DataFrame, minimum: int) -> int:
    """At least ``minimum`` and at least the session's shuffle partition count.

    A cluster sizes its shuffle partitions to its data, so with this many
    sub-groups even a group holding a third of all rows is cut into pieces no
    larger than a third of one partition, without an extra pass to count rows.
    """
    return max(minimum, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def rank_within_groups(
    df: DataFrame, group: list[str], order: Column, salt_buckets: int | None = None
) -> DataFrame:
    """Add ``_rank`` (1-based, by ``order`` within ``group``) and ``_size`` (group size).

    Rows are ordered by (salt, order) inside their group, the salt taken from
    ``order``, which must be a uniform hash. Each (group, salt) sub-group is
    ranked on its own; the sub-group offsets come from their counts. The salt
    count follows the shuffle partition count, so even a group holding a third
    of all rows is ranked in many tasks.
    """
    if salt_buckets is None:
        salt_buckets = _buckets_for(df, 64)
    salted = df.withColumn("_order", order).withColumn("_salt", F.pmod(F.col("_order"), F.lit(salt_buckets)))
    keys = group + ["_salt"]
    sizes = salted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sn"))
    w_off = Window.partitionBy(*group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group)
    offsets = sizes.select(
        *keys,
        F.coalesce(F.sum("_sn").over(w_off), F.lit(0)).alias("_soff"),
        F.sum("_sn").over(w_all).alias("_size"),
    )
    w_local = Window.partitionBy(*keys).orderBy("_order")
    ranked = salted.withColumn("_local", F.row_number().over(w_local))
    return (
        ranked.join(offsets, keys)
        .withColumn("_rank", F.col("_soff") + F.col("_local"))
        .drop("_salt", "_sn", "_soff", "_local", "_order")
    )


def hash_rank(df: DataFrame, h: Column, buckets: int | None = None, max_broadcast: int = 1_000_000) -> DataFrame:
    """Add ``_rank`` (1-based) over all rows ordered by the hash ``h``; ``_total`` row count.

    Buckets are ranges of the hash, ranked separately; their offsets come from a
    table of bucket counts, broadcast after a size check because it holds
    ``buckets`` rows. The bucket count follows the shuffle partition count.
    """
    if buckets is None:
        buckets = _buckets_for(df, 1024)
    width = F.lit(float(buckets))
    b = F.least(F.floor(unit_interval(h) * width), F.lit(buckets - 1)).cast("int")
    with_b = df.withColumn("_h", h).withColumn("_b", b)
    counts = with_b.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_boff"),
        F.sum("_bn").over(Window.partitionBy()).alias("_total"),
    )
    local = Window.partitionBy("_b").orderBy(F.shiftrightunsigned("_h", 1), "_h")
    ranked = with_b.withColumn("_local", F.row_number().over(local))
    return (
        ranked.join(broadcast_if_small(offsets, max_broadcast), "_b")
        .withColumn("_rank", F.col("_boff") + F.col("_local"))
        .drop("_b", "_bn", "_boff", "_local", "_h")
    )


def per_user_split(events: DataFrame, train_ratio: Fraction = Fraction(9, 10), seed: int = 42,
                   min_lines: int = 5) -> DataFrame:
    """Per customer with at least ``min_lines`` lines: a seeded shuffle, first floor(ratio n) train."""
    copies = with_copy_index(events, EVENT_COLUMNS)
    order = seeded_hash(seed, *EVENT_COLUMNS, "_copy")
    ranked = rank_within_groups(copies, ["customer_id"], order).where(F.col("_size") >= min_lines)
    a, b = train_ratio.numerator, train_ratio.denominator
    n_train = F.floor(F.col("_size") * F.lit(a) / F.lit(b))
    side = F.when((F.col("_rank") <= n_train) | (F.col("_size") == 1), F.lit("train")).otherwise(F.lit("test"))
    return ranked.select(*EVENT_COLUMNS, side.alias("side"))


def kfold_split(events: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Every line gets a fold in 0..k-1; fold sizes differ by at most one line."""
    copies = with_copy_index(events, EVENT_COLUMNS)
    ranked = hash_rank(copies, seeded_hash(seed, *EVENT_COLUMNS, "_copy"))
    return ranked.select(*EVENT_COLUMNS, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int").alias("fold"))


def leave_last_out(events: DataFrame, min_interactions: int = 2) -> DataFrame:
    """Each eligible customer's latest line goes to 'test' (ties: code, then quantity ascending).

    Identical lines are counted first. The held-out line is then taken off the count of its
    group, so lines are never brought together by customer.
    """
    if min_interactions > 2:
        events = filter_min_interactions(events, min_interactions)
    groups = written_once(events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_k")), "purchases")
    days = groups.groupBy("customer_id", "invoice_date").agg(
        F.sum("_k").alias("_k"), F.min(F.struct("stock_code", "quantity")).alias("_pick")
    )
    last = days.groupBy("customer_id").agg(
        F.sum("_k").alias("_lines"), F.max_by(F.struct("_pick.*", "invoice_date"), "invoice_date").alias("_last")
    )
    last = last.select("customer_id", "_last.*", "_lines")
    test = last.where(F.col("_lines") >= min_interactions).select(*EVENT_COLUMNS, F.lit("test").alias("side"))
    left = groups.unionByName(last.select(*EVENT_COLUMNS, F.lit(-1).cast("long").alias("_k")))
    left = left.groupBy(*EVENT_COLUMNS).agg(F.sum("_k").cast("int").alias("_k")).where("_k > 0")
    return test.unionByName(left.select(*EVENT_COLUMNS, F.explode(F.array_repeat(F.lit("train"), F.col("_k"))).alias("side")))


def _sample_by_hash(df: DataFrame, h: Column, n: int, margin: float = 1.5) -> DataFrame:
    """The ``n`` rows with the smallest hash, without a global sort of all rows.

    A threshold keeps about ``margin * n`` rows (a distributed filter); the exact
    top ``n`` of those is a small ordered limit. If too few pass, the threshold grows.
    """
    total = df.count()
    if total <= n:
        return df
    hashed = df.withColumn("_u", unit_interval(h)).withColumn("_h", h)
    frac = min(1.0, margin * n / total + 1e-9)
    while True:
        kept = hashed.where(F.col("_u") < F.lit(frac))
        if frac >= 1.0 or kept.count() >= n:
            break
        frac = min(1.0, frac * 2)
    return kept.orderBy("_u", "_h").limit(n).drop("_u", "_h")


def sample_users(events: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` distinct purchasing customers, each equally likely, seeded."""
    users = events.select("customer_id").distinct()
    return _sample_by_hash(users, seeded_hash(seed, "customer_id"), n)


def sample_rows(events: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """``n`` purchase lines drawn without replacement, each line equally likely, seeded."""
    copies = with_copy_index(events, EVENT_COLUMNS)
    sample = _sample_by_hash(copies, seeded_hash(seed, *EVENT_COLUMNS, "_copy"), n)
    return sample.select(*EVENT_COLUMNS)
