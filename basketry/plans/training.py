"""Training jobs: the four recommenders and the three end-to-end recommender jobs.

The collaborative job splits purchases in time, trains ALS, BPR and logistic MF,
compares them on the same test users, then refits ALS on all purchases and
recommends unseen products. The hybrid jobs train the WARP model with text and
purchase-history (holdout) or identity (cross-validated) features and save the
model for serving.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.models import recommenders as M
from basketry.models.store import FactorModel
from basketry.operators import evaluation as E
from basketry.operators import features as FE
from basketry.operators import interactions as I
from basketry.operators import scoring as R
from basketry.operators import splits as S
from basketry.plans.recsys_data import purchase_events
from basketry.plans.sales import sales_history
from basketry.session import ensure_checkpoint_dir, scratch_dir, ship_package
from basketry.sources import sinks, tables

EVENT_COLUMNS = ["customer_id", "stock_code", "quantity", "invoice_date"]


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return (out or scratch_dir(spark, name)).rstrip("/")


def sales_once(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales lines for training, which reads them several times: they are cleaned once and written."""
    return sinks.written_once(sales_history(spark, folder).select(*EVENT_COLUMNS, "description"), "sales")


def side_by_side(spark: SparkSession, fits: list[Callable]) -> list:
    """Fit independent models at the same time; the results come in the order of ``fits``.

    A fit is a row of short jobs, each with a slow last task. Jobs of the other fits use the cores that wait for it.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(max(1, len(fits))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(fit)) for fit in fits]
        return [model.result() for model in running]


def text_features(sales: DataFrame, ngrams: bool = False) -> tuple[DataFrame, FE.TfidfModel]:
    """(stock_code, feature, weight) TF-IDF item features of the item documents."""
    docs = FE.item_documents(sales)
    kw = {"ngram_range": (1, 2), "min_df": 5, "max_df": 0.7} if ngrams else {}
    weights, model = FE.tfidf(docs, **kw)
    return weights.select("stock_code", F.col("term").alias("feature"), "weight"), model


def fit_als(spark: SparkSession, folder: str) -> DataFrame:
    return M.fit_als(purchase_events(spark, folder)).as_long_table()


def fit_bpr(spark: SparkSession, folder: str) -> DataFrame:
    return M.fit_bpr(purchase_events(spark, folder)).as_long_table()


def fit_logistic_mf(spark: SparkSession, folder: str) -> DataFrame:
    return M.fit_logistic_mf(purchase_events(spark, folder)).as_long_table()


def fit_hybrid_warp(spark: SparkSession, folder: str) -> DataFrame:
    """WARP with identity user features and unigram TF-IDF item features, 128 components."""
    sales = sales_once(spark, folder)
    feats, _ = text_features(sales)
    return M.fit_hybrid(I.interactions(sales), item_features=feats).as_long_table()


def evaluate_unseen(model: FactorModel, train: DataFrame, truth: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Ranking metrics at ``k`` with the user's train items excluded."""
    seen = train.select("customer_id", "stock_code").distinct()
    recs = R.recommend(model.users.join(users, "customer_id", "left_semi"), model.items, k, seen=seen)
    return E.ranking_metrics(recs, truth, k, users)


def evaluate_with_seen(model: FactorModel, truth: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Precision, recall and F1 at ``k`` when bought items may be recommended."""
    recs = R.recommend(model.users.join(users, "customer_id", "left_semi"), model.items, k)
    return E.ranking_metrics(recs, truth, k, users).drop("hit_rate")


COLLABORATIVE_FITS = {
    "als": M.fit_als,
    "bpr": M.fit_bpr,
    "logistic_mf": M.fit_logistic_mf,
}


def compare_on_split(split: DataFrame, k: int = 5) -> DataFrame:
    """(model, users, hit_rate, precision, recall, f1) for each collaborative model."""
    train = split.where("side = 'train'").select(*EVENT_COLUMNS)
    truth = split.where("side = 'test'").select("customer_id", "stock_code").distinct()
    users = truth.select("customer_id").distinct()
    rows = []
    models = side_by_side(split.sparkSession, [lambda fit=fit: fit(train) for fit in COLLABORATIVE_FITS.values()])
    for name, model in zip(COLLABORATIVE_FITS, models):
        metrics = evaluate_unseen(model, train, truth, users, k)
        rows.append(metrics.select(F.lit(name).alias("model"), "users", "hit_rate", "precision", "recall", "f1"))
    return reduce(DataFrame.unionByName, rows)


def cross_validate(assigned: DataFrame, fit, folds: int = 3, k: int = 5) -> DataFrame:
    """Train on all folds but one and score that one, for each fold; then the means.

    ``assigned`` holds purchase lines with a ``fold`` column; ``fit`` maps train
    lines to a ``FactorModel``. Rows (fold, users, precision, recall, f1): one
    per fold, users = customers with lines in that fold, bought items may be
    recommended; then fold -1 with the means of precision, recall and the
    per-fold F1, users = all customers.
    """
    rows = []
    parts = [assigned.where(F.col("fold") != fold).select(*EVENT_COLUMNS) for fold in range(folds)]
    models = side_by_side(assigned.sparkSession, [lambda part=part: fit(part) for part in parts])
    for fold, model in enumerate(models):
        test = assigned.where(F.col("fold") == fold)
        truth = test.select("customer_id", "stock_code").distinct()
        users = test.select("customer_id").distinct()
        m = evaluate_with_seen(model, truth, users, k)
        rows.append(m.select(F.lit(fold).cast("int").alias("fold"), "users", "precision", "recall", "f1"))
    per_fold = reduce(DataFrame.unionByName, rows).checkpoint(eager=True)
    all_users = assigned.select(F.count_distinct("customer_id").cast("bigint")).scalar()
    means = per_fold.agg(
        F.lit(-1).cast("int").alias("fold"),
        F.lit(all_users).cast("bigint").alias("users"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    )
    return per_fold.unionByName(means)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    split = S.time_split(purchase_events(spark, folder))
    split = split.checkpoint(eager=True)
    return compare_on_split(split)


def collaborative_train_recommend(spark: SparkSession, folder: str, out: str | None = None, n: int = 5) -> DataFrame:
    """Time split, three models compared, ALS refit on all purchases, top-n unseen per customer."""
    base = _out(spark, out, "collaborative")
    events = sinks.written_once(purchase_events(spark, folder), "purchases")
    split = S.time_split(events).checkpoint(eager=True)

    def compare() -> None:
        compare_on_split(split).write.mode("overwrite").parquet(f"{base}/model_comparison")

    _, model = side_by_side(spark, [compare, lambda: M.fit_als(events)])
    bought = events.select("customer_id", "stock_code").distinct()
    recs = R.recommend(model.users, model.items, n, seen=bought)
    recs.write.mode("overwrite").parquet(f"{base}/recommendations")
    written = spark.read.parquet(f"{base}/recommendations")
    sinks.export_csv(written, f"{base}/recommendations_csv")
    return written.select("customer_id", "rank", "stock_code", "score")


def hybrid_holdout_train_eval(spark: SparkSession, folder: str, out: str | None = None, k: int = 5) -> DataFrame:
    """Per-user split, n-gram text and train-side history features, WARP (64), precision at k."""
    base = _out(spark, out, "hybrid-holdout")
    sales = sales_once(spark, folder)
    events = I.interactions(sales)
    split = S.per_user_split(events).checkpoint(eager=True)
    train = split.where("side = 'train'").select(*EVENT_COLUMNS)
    truth = split.where("side = 'test'").select("customer_id", "stock_code").distinct()
    users = truth.select("customer_id").distinct()
    item_feats, tfidf_model = text_features(sales, ngrams=True)
    history = FE.history_features(train)
    model = M.fit_hybrid(train, item_features=item_feats, user_history=history, factors=64,
                         items=FE.item_documents(sales).select("stock_code"))
    metrics = evaluate_with_seen(model, truth, users, k)
    model = FactorModel(model.users, model.items,
                        {"item_features": item_feats, "user_features": history, "terms": tfidf_model.terms},
                        model.params)
    FactorModel.from_tables(model).save(f"{base}/model")
    return metrics.select(F.col("k").cast("int"), "users", "precision", "recall", "f1")


def hybrid_cv_train_eval(spark: SparkSession, folder: str, out: str | None = None, k: int = 5, folds: int = 3) -> DataFrame:
    """Three shuffled folds: train on two, score the third; means in fold -1; refit and save."""
    base = _out(spark, out, "hybrid-cv")
    sales = sales_once(spark, folder)
    events = I.interactions(sales)
    assigned = S.kfold_split(events, folds).checkpoint(eager=True)
    item_feats, tfidf_model = text_features(sales)
    items = FE.item_documents(sales).select("stock_code")
    scores = cross_validate(assigned, lambda train: M.fit_hybrid(train, item_features=item_feats, items=items),
                            folds, k)
    final = M.fit_hybrid(events, item_features=item_feats, items=items)
    served = FactorModel(final.users, final.items, {"item_features": item_feats, "terms": tfidf_model.terms},
                         final.params)
    FactorModel.from_tables(served).save(f"{base}/model")
    return scores


def launch_new_products(spark: SparkSession, folder: str, out: str | None = None, n: int = 5) -> DataFrame:
    """Train and save the hybrid model, load it, and rank new products per customer by their descriptions."""
    base = _out(spark, out, "launch")
    sales = sales_once(spark, folder)
    feats, vocabulary = text_features(sales)
    fitted = M.fit_hybrid(I.interactions(sales), item_features=feats)
    parts = fitted.parts | {"item_features": feats, "terms": vocabulary.terms}
    FactorModel.from_tables(FactorModel(fitted.users, fitted.items, parts, fitted.params)).save(f"{base}/model")
    vocabulary.save(f"{base}/vocabulary")

    model = FactorModel.load(spark, f"{base}/model")
    products = tables.read_parquet(spark, tables.table_path(folder, "new_products"))
    weights = FE.TfidfModel.load(spark, f"{base}/vocabulary").transform(products)
    vectors = model.vectors_of(weights.withColumnRenamed("term", "feature"), products)
    return R.recommend_look_alikes(model.users, vectors, n)
