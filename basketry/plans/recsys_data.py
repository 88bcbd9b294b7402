"""Recommender input jobs: events, matrices, indexes, splits, samples and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import approx as A
from basketry.operators import features as FE
from basketry.operators import interactions as I
from basketry.operators import splits as S
from basketry.operators.ranking import dense_index
from basketry.operators.rfm import rfm_metrics as rfm_metrics_op
from basketry.plans.sales import sales_history, staged_sales
from basketry.session import scratch_dir
from basketry.sources.tables import read_parquet, table_path


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    return I.interactions(sales_history(spark, folder))


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_events(spark, folder)


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return I.interaction_matrix(purchase_events(spark, folder))


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    return I.dataset_stats(purchase_events(spark, folder))


def filter_min_interactions(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return I.filter_min_interactions(purchase_events(spark, folder), n)


def customer_index(spark: SparkSession, folder: str) -> DataFrame:
    return I.customer_index(purchase_events(spark, folder))


def item_index(spark: SparkSession, folder: str) -> DataFrame:
    return I.item_index(purchase_events(spark, folder))


def indexed_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return I.indexed_interactions(purchase_events(spark, folder))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    return S.time_split(purchase_events(spark, folder))


def split_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_stats(time_split(spark, folder))


def per_user_split(spark: SparkSession, folder: str) -> DataFrame:
    return S.per_user_split(purchase_events(spark, folder))


def kfold_split(spark: SparkSession, folder: str) -> DataFrame:
    return S.kfold_split(purchase_events(spark, folder))


def leave_last_out(spark: SparkSession, folder: str) -> DataFrame:
    return S.leave_last_out(purchase_events(spark, folder))


def sample_users(spark: SparkSession, folder: str) -> DataFrame:
    return S.sample_users(purchase_events(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.sample_rows(purchase_events(spark, folder))


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    return FE.item_documents(sales_history(spark, folder))


def _tfidf(spark: SparkSession, folder: str, out: str | None, **kw) -> DataFrame:
    docs = FE.item_documents(sales_history(spark, folder))
    weights, model = FE.tfidf(docs, **kw)
    model.save(out or scratch_dir(spark, "tfidf"))
    return weights


def tfidf_unigram(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unigram TF-IDF of item documents; the fitted term table is saved under ``out``."""
    return _tfidf(spark, folder, out)


def tfidf_ngrams(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unigrams and bigrams, kept when 5 <= df <= 0.7 N; the term table is saved under ``out``."""
    return _tfidf(spark, folder, out, ngram_range=(1, 2), min_df=5, max_df=0.7)


def item_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights of words and pairs in dense coordinates, with a zero row for indexed products without text."""
    weights = tfidf_ngrams(spark, folder)
    terms = dense_index(weights, "term").withColumnRenamed("idx", "feature_idx")
    items = item_index(spark, folder).withColumnRenamed("idx", "item_idx")
    aligned = FE.align_item_features(items, weights.join(terms, "term").select("stock_code", "feature_idx", "weight"))
    weight = F.coalesce("weight", F.lit(0.0)).alias("weight")
    return aligned.join(items, "stock_code").select("item_idx", "stock_code", "feature_idx", weight)


def history_features(spark: SparkSession, folder: str) -> DataFrame:
    split = per_user_split(spark, folder)
    return FE.history_features(split.where("side = 'train'"))


def approx_time_split_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_time_cutoff(purchase_events(spark, folder))


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_rfm_scores(rfm_metrics_op(staged_sales(spark, folder)))


def approx_monthly_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_monthly_distinct_counts(staged_sales(spark, folder))


def new_item_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """TF-IDF weights of newly catalogued products, by the vocabulary that training saved."""
    path = (out or scratch_dir(spark, "vocabulary")).rstrip("/")
    FE.tfidf(FE.item_documents(sales_history(spark, folder)))[1].save(path)
    return FE.TfidfModel.load(spark, path).transform(read_parquet(spark, table_path(folder, "new_products")))
