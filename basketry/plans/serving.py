"""Scoring, recommendation, evaluation and serving jobs with a saved factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.models.store import FactorModel
from basketry.operators import evaluation as E
from basketry.operators import rfm as rfm_ops
from basketry.operators import scoring as R
from basketry.operators import splits as S
from basketry.operators.cleaning import clean_sales, positive_quantity
from basketry.operators.interactions import PURCHASES_CTE
from basketry.operators.rfm import RFM_SEGMENTS_SQL
from basketry.operators.scoring import SCORES_CTE
from basketry.operators.splits import LEAVE_LAST_OUT_SQL, TIME_SPLIT_SQL
from basketry.plans.etl import parse_drops
from basketry.plans.recsys_data import purchase_events
from basketry.plans.sales import staged_sales
from basketry.schema import RAW_COLUMNS, RECOMMENDATION_TABLE
from basketry.session import scratch_dir
from basketry.sources import sinks, tables

SCORE_PAIRS_SQL = f"""
WITH {PURCHASES_CTE}
SELECT p.customer_id, p.stock_code,
       list_dot_product(CAST(u.factors AS DOUBLE[]), CAST(i.factors AS DOUBLE[]))
         + CAST(u.bias AS DOUBLE) + CAST(i.bias AS DOUBLE) AS score
FROM (SELECT DISTINCT customer_id, stock_code FROM purchases) p
JOIN model_user_factors u USING (customer_id)
JOIN model_item_factors i USING (stock_code)
"""

RECOMMEND_UNSEEN_SQL = f"""
WITH {PURCHASES_CTE}, {SCORES_CTE},
bought AS (SELECT DISTINCT customer_id, stock_code FROM purchases),
cand AS (
  SELECT s.* FROM scores s
  WHERE s.customer_id IN (SELECT customer_id FROM bought)
    AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id
                    AND b.stock_code = s.stock_code)
)
SELECT customer_id, CAST(rk AS INTEGER) AS rank, stock_code, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS rk FROM cand)
WHERE rk <= 5
"""

RECOMMEND_FOR_SEGMENT_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL}), {SCORES_CTE}
SELECT customer_id, CAST(rk AS INTEGER) AS rank, stock_code, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS rk
  FROM scores
  WHERE customer_id IN (SELECT customer_id FROM seg WHERE segment_name = 'At Risk'))
WHERE rk <= 10
"""


def _metrics_sql(exclude_train: bool) -> str:
    exclusion = (
        "AND NOT EXISTS (SELECT 1 FROM train t WHERE t.customer_id = s.customer_id"
        " AND t.stock_code = s.stock_code)"
        if exclude_train
        else ""
    )
    hit_col = "avg(CAST(h > 0 AS DOUBLE)) AS hit_rate," if exclude_train else ""
    return f"""
WITH split AS ({TIME_SPLIT_SQL}), {SCORES_CTE},
train AS (SELECT DISTINCT customer_id, stock_code FROM split WHERE side = 'train'),
truth AS (SELECT DISTINCT customer_id, stock_code FROM split WHERE side = 'test'),
cand AS (
  SELECT s.* FROM scores s
  WHERE s.customer_id IN (SELECT customer_id FROM truth) {exclusion}
),
recs AS (
  SELECT customer_id, stock_code FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS rk
    FROM cand)
  WHERE rk <= 5
),
hits AS (SELECT customer_id, count(*) AS h FROM recs JOIN truth USING (customer_id, stock_code) GROUP BY 1),
sizes AS (SELECT customer_id, count(*) AS n FROM truth GROUP BY 1),
per AS (SELECT customer_id, coalesce(h, 0) AS h, n FROM sizes LEFT JOIN hits USING (customer_id)),
m AS (
  SELECT CAST(count(*) AS BIGINT) AS users, {hit_col}
         coalesce(avg(h / 5.0), 0.0) AS precision, coalesce(avg(CAST(h AS DOUBLE) / n), 0.0) AS recall
  FROM per
)
SELECT 5 AS k, users, {"coalesce(hit_rate, 0.0) AS hit_rate," if exclude_train else ""} precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


RANKING_METRICS_SQL = _metrics_sql(True)
PRECISION_RECALL_AT_K_SQL = _metrics_sql(False)

LEAVE_ONE_OUT_METRICS_SQL = f"""
WITH llo AS ({LEAVE_LAST_OUT_SQL}), {SCORES_CTE},
held AS (SELECT customer_id, stock_code FROM llo WHERE side = 'test'
         AND customer_id IN (SELECT customer_id FROM model_user_factors)
         AND stock_code IN (SELECT stock_code FROM model_item_factors)),
train AS (SELECT DISTINCT customer_id, stock_code FROM llo WHERE side = 'train'),
sc AS (
  SELECT s.*, CASE WHEN t.stock_code IS NULL THEN 0 ELSE 1 END AS seen
  FROM scores s LEFT JOIN train t USING (customer_id, stock_code)
  WHERE s.customer_id IN (SELECT customer_id FROM held)
),
tgt AS (SELECT sc.customer_id, sc.score AS ts, sc.seen AS tseen, sc.stock_code AS tcode
        FROM sc JOIN held USING (customer_id, stock_code)),
ranks AS (
  SELECT t.customer_id,
         1 + count(*) FILTER (WHERE s.seen < t.tseen OR (s.seen = t.tseen AND (s.score > t.ts
             OR (s.score = t.ts AND s.stock_code < t.tcode)))) AS rank
  FROM tgt t JOIN sc s USING (customer_id) GROUP BY 1
)
SELECT 10 AS k, CAST(count(*) AS BIGINT) AS users, avg(CAST(rank <= 10 AS DOUBLE)) AS hit_rate,
       avg(1.0 / rank) AS mrr, median(CAST(rank AS DOUBLE)) AS median_rank
FROM ranks
"""


def saved_model(spark: SparkSession, folder: str) -> FactorModel:
    return FactorModel(tables.user_factors(spark, folder), tables.item_factors(spark, folder))


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    model = saved_model(spark, folder)
    pairs = purchase_events(spark, folder).select("customer_id", "stock_code").distinct()
    return R.score_pairs(pairs, model.users, model.items)


def recommend_unseen(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top ``n`` never-bought items per purchasing customer with factors."""
    model = saved_model(spark, folder)
    bought = purchase_events(spark, folder).select("customer_id", "stock_code").distinct()
    buyers = model.users.join(bought.select("customer_id").distinct(), "customer_id", "left_semi")
    return R.recommend(buyers, model.items, n, seen=bought)


def all_recommendations(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top ``n`` items for every user of the model; bought items are not excluded."""
    model = saved_model(spark, folder)
    return R.recommend(model.users, model.items, n)


def recommend_for_segment(spark: SparkSession, folder: str, segment: str = "At Risk", n: int = 10) -> DataFrame:
    """Top ``n`` items for each customer of one named RFM segment who has factors."""
    model = saved_model(spark, folder)
    segments = rfm_ops.rfm_segments(rfm_ops.rfm(staged_sales(spark, folder)))
    members = segments.where(F.col("segment_name") == segment).select("customer_id")
    return R.recommend(model.users.join(members, "customer_id", "left_semi"), model.items, n)


def _time_split_eval(spark: SparkSession, folder: str, exclude_seen: bool, k: int = 5) -> DataFrame:
    model = saved_model(spark, folder)
    split = S.time_split(purchase_events(spark, folder))
    train = split.where("side = 'train'").select("customer_id", "stock_code").distinct()
    truth = split.where("side = 'test'").select("customer_id", "stock_code").distinct()
    test_users = truth.select("customer_id").distinct()
    users = model.users.join(test_users, "customer_id", "left_semi")
    recs = R.recommend(users, model.items, k, seen=train if exclude_seen else None)
    return E.ranking_metrics(recs, truth, k, test_users)


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rate, precision, recall and F1 at 5 on the time split, seen items excluded."""
    return _time_split_eval(spark, folder, exclude_seen=True)


def precision_recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 at 5 on the time split; bought items may be recommended."""
    return _time_split_eval(spark, folder, exclude_seen=False).drop("hit_rate")


def leave_one_out_metrics(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Hit rate at ``k``, MRR and median rank of each held-out last purchase."""
    model = saved_model(spark, folder)
    split = S.leave_last_out(purchase_events(spark, folder))
    held = split.where("side = 'test'").select("customer_id", "stock_code")
    train = split.where("side = 'train'").select("customer_id", "stock_code").distinct()
    ranks = R.rank_of_items(model.users, model.items, held, train)
    return E.leave_one_out_summary(ranks, k)


def serve_recommendations(model: FactorModel, n: int, csv_path: str, table: str, location: str) -> DataFrame:
    """Rank ``n`` items per known user, export CSV and fill the table; both only if the table is empty."""
    sinks.require_empty(model.users.sparkSession, table)
    recs = R.recommend(model.users, model.items, n)
    out = recs.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        "stock_code",
        F.col("score").cast("double").alias("score"),
        F.col("rank").cast("bigint").alias("rank"),
    )
    staged = f"{location}__staged"
    out.write.mode("overwrite").parquet(staged)
    written = out.sparkSession.read.schema(RECOMMENDATION_TABLE).parquet(staged)
    sinks.export_csv(written, csv_path)
    return sinks.write_recommendations(written, table, location)


def serve_hybrid_recommendations(spark: SparkSession, folder: str, out: str | None = None,
                                 table: str | None = None) -> DataFrame:
    """Serving job: load the saved model, rank 5 per user, export CSV and a new table."""
    base = (out or scratch_dir(spark, "serve")).rstrip("/")
    model = FactorModel.load(spark, FactorModel.from_tables(saved_model(spark, folder)).save(f"{base}/model"))
    name = table or f"recommendations_{base.rsplit('-', 1)[-1]}"
    return serve_recommendations(model, 5, f"{base}/recommendations_csv", name, f"{base}/warehouse/{name}")


def save_load_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the model with encoders and feature tables, load it back, list what was loaded."""
    base = (out or scratch_dir(spark, "model")).rstrip("/")
    path = FactorModel.from_tables(saved_model(spark, folder)).save(f"{base}/model")
    return FactorModel.load(spark, path).summary()


def recommend_for(model_users: DataFrame, items: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` items for the listed customers; one row with rank 0 for each that the model does not know.

    ``customers`` has a ``customer_id`` column and may hold one customer or many, repeats included.
    """
    asked = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    best = R.recommend_hybrid(model_users, items, n, asked).select(
        "customer_id", F.lit(True).alias("known"), "rank", "stock_code", "score"
    )
    unknown = asked.join(model_users.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id",
        F.lit(False).alias("known"),
        F.lit(0).alias("rank"),
        F.lit(None).cast("string").alias("stock_code"),
        F.lit(None).cast("double").alias("score"),
    )
    return best.unionByName(unknown)


def recommend_for_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer a campaign's list of customers from the saved model."""
    requests = spark.read.parquet(tables.table_path(folder, "recommendation_requests"))
    model = saved_model(spark, folder)
    return recommend_for(model.users, model.items, requests)


def uptake(served: DataFrame, later: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: customers served, those who bought later, and those who bought what was recommended.

    ``served`` has (customer_id, stock_code), ``later`` clean purchase lines, ``segments`` (customer_id, segment_name).
    """
    spent = later.groupBy("customer_id", "stock_code").agg(F.sum("total_price").alias("spent"))
    hits = served.join(spent, ["customer_id", "stock_code"]).groupBy("customer_id").agg(F.sum("spent").alias("spent"))
    buyers = spent.select("customer_id", F.lit(True).alias("bought")).distinct()
    per_customer = served.select("customer_id").distinct().join(segments, "customer_id")
    per_customer = per_customer.join(buyers, "customer_id", "left").join(hits, "customer_id", "left")
    counts = per_customer.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("served"),
        F.count("bought").alias("buyers"),
        F.count("spent").alias("takers"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(38,4)").alias("hit_revenue"),
    )
    return counts.select("segment_name", "served", "buyers", "takers", (F.col("takers") / F.col("served")).alias("uptake"), "hit_revenue")


def recommendation_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Follow up the recommendations of unseen products in the export files delivered since."""
    lines = parse_drops(spark, folder)[0].select(*RAW_COLUMNS)
    latest = tables.retail_lines(spark, folder).select(F.max("invoice_date")).scalar()
    later = positive_quantity(clean_sales(lines)).where(F.col("invoice_date") > latest)
    segments = rfm_ops.rfm_segments(rfm_ops.rfm(staged_sales(spark, folder))).select("customer_id", "segment_name")
    return uptake(recommend_unseen(spark, folder), later, segments)
