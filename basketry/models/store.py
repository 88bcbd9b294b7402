"""Saving and loading factor models with their encoders and feature tables.

A model is a folder of Parquet tables, one per part, plus a JSON file of
parameters, so any Spark job (or another engine) can read it back. Parts:
user and item factors, the id encoders (dense indexes), the feature tables that
built the vectors, and the fitted text vocabulary when there is one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.ranking import dense_index

PARTS = ["user_factors", "item_factors", "user_index", "item_index", "user_features", "item_features", "item_embeddings", "terms"]


class FactorModel:
    """User and item vectors (with biases) and everything needed to serve them."""

    def __init__(self, users: DataFrame, items: DataFrame, parts: dict[str, DataFrame] | None = None,
                 params: dict | None = None):
        self.users = users.select("customer_id", "factors", "bias")
        self.items = items.select("stock_code", "factors", "bias")
        self.parts = dict(parts or {})
        self.params = dict(params or {})

    @classmethod
    def from_tables(cls, model: "FactorModel", params: dict | None = None) -> "FactorModel":
        """Add encoders and identity feature tables to bare factor tables."""
        parts = dict(model.parts)
        parts.setdefault("user_index", dense_index(model.users, "customer_id"))
        parts.setdefault("item_index", dense_index(model.items, "stock_code"))
        parts.setdefault(
            "user_features",
            model.users.select("customer_id", F.col("customer_id").cast("string").alias("feature"),
                               F.lit(1.0).alias("weight")),
        )
        parts.setdefault(
            "item_features",
            model.items.select("stock_code", F.col("stock_code").alias("feature"), F.lit(1.0).alias("weight")),
        )
        merged = dict(model.params)
        merged.update(params or {})
        return cls(model.users, model.items, parts, merged)

    def save(self, path: str) -> str:
        """Write every part under ``path`` (replacing an older save there); returns ``path``."""
        spark = self.users.sparkSession
        path = path.rstrip("/")
        self.users.write.mode("overwrite").parquet(f"{path}/user_factors")
        self.items.write.mode("overwrite").parquet(f"{path}/item_factors")
        for name, df in self.parts.items():
            df.write.mode("overwrite").parquet(f"{path}/{name}")
        meta = {"parts": sorted(self.parts), "params": self.params}
        spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/_meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        path = path.rstrip("/")
        meta = json.loads(spark.read.text(f"{path}/_meta").first()[0])
        users = spark.read.parquet(f"{path}/user_factors")
        items = spark.read.parquet(f"{path}/item_factors")
        parts = {name: spark.read.parquet(f"{path}/{name}") for name in meta["parts"]}
        return cls(users, items, parts, meta["params"])

    def vectors_of(self, features: DataFrame, items: DataFrame) -> DataFrame:
        """Vectors and biases of ``items`` that the model never saw, from the embeddings of their features.

        ``features`` has ``stock_code``, ``feature`` and ``weight``. An item without a known feature gets zeros.
        """
        known = features.join(self.parts["item_embeddings"], "feature")
        own = known.groupBy("stock_code").agg(
            F.sort_array(F.collect_list(F.struct("feature", "weight", "factors", "bias"))).alias("parts")
        )
        zeros = F.array_repeat(F.lit(0.0), int(self.params["factors"]))
        parts = F.coalesce("parts", F.array().cast(own.schema["parts"].dataType))

        def add(total, part):
            return F.zip_with(total, part["factors"], lambda x, y: x + part["weight"] * y)

        return items.select("stock_code").join(own, "stock_code", "left").select(
            "stock_code",
            F.aggregate(parts, zeros, add).alias("factors"),
            F.aggregate(parts, F.lit(0.0), lambda total, part: total + part["weight"] * part["bias"]).alias("bias"),
        )

    def summary(self) -> DataFrame:
        """(part, rows) for each saved part."""
        spark = self.users.sparkSession
        frames = {"user_factors": self.users, "item_factors": self.items, **self.parts}
        out = None
        for name, df in frames.items():
            part = df.select(F.lit(name).alias("part"), F.count(F.lit(1)).cast("bigint").alias("rows")).groupBy(
                "part"
            ).agg(F.sum("rows").cast("bigint").alias("rows"))
            out = part if out is None else out.unionByName(part)
        return out if out is not None else spark.createDataFrame([], "part string, rows bigint")

    def as_long_table(self) -> DataFrame:
        """(side, id, factors, bias) with ids as text, the trainers' output form."""
        u = self.users.select(F.lit("user").alias("side"), F.col("customer_id").cast("string").alias("id"),
                              "factors", F.col("bias").cast("float").alias("bias"))
        i = self.items.select(F.lit("item").alias("side"), F.col("stock_code").alias("id"), "factors",
                              F.col("bias").cast("float").alias("bias"))
        return u.unionByName(i)
