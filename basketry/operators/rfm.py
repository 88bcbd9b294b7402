"""RFM mart: recency, frequency and monetary value, their quintile scores and named segments.

Recency is measured against the latest date in the whole data, taken as a scalar
subquery over the per-customer aggregate. Scores are ``ntile(5)`` over all
customers with ties broken by customer id, computed by the distributed global
rank rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import CLEAN_LINES_CTE
from basketry.operators.ranking import global_ntile
from basketry.session import ensure_checkpoint_dir

RFM_METRICS_SQL = f"""
WITH {CLEAN_LINES_CTE},
per_customer AS (
  SELECT customer_id, max(invoice_date) AS last_ts, count(DISTINCT invoice) AS frequency,
         CAST(sum(total_price) AS DECIMAL(38, 4)) AS monetary
  FROM sales GROUP BY customer_id
)
SELECT customer_id,
       CAST(date_diff('day', CAST(last_ts AS DATE),
                      CAST((SELECT max(last_ts) FROM per_customer) AS DATE)) AS INTEGER) AS recency,
       CAST(frequency AS BIGINT) AS frequency, monetary
FROM per_customer
"""

RFM_SQL = f"""
WITH metrics AS ({RFM_METRICS_SQL}),
scored AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS recency_score,
    CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS frequency_score,
    CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS monetary_score
  FROM metrics
)
SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score,
       monetary_score,
       CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR)
         || CAST(monetary_score AS VARCHAR) AS rfm_segment
FROM scored
"""

# Segment rules, first match wins: (name, condition on R, F, M).
SEGMENT_RULES = [
    ("Champions", "R = 5 AND F >= 4 AND M >= 4"),
    ("Loyal Customers", "R >= 4 AND F >= 3"),
    ("Potential Loyalists", "R >= 3 AND F >= 2 AND M >= 2"),
    ("New Customers", "R = 5 AND F = 1"),
    ("At Risk", "R <= 2 AND F >= 2 AND M >= 2"),
    ("Hibernating", "R <= 2 AND F <= 2 AND M <= 2"),
]
DEFAULT_SEGMENT = "Others"


def _segment_case_sql() -> str:
    whens = " ".join(
        f"WHEN {cond.replace('R', 'recency_score').replace('F', 'frequency_score').replace('M', 'monetary_score')} THEN '{name}'"
        for name, cond in SEGMENT_RULES
    )
    return f"CASE {whens} ELSE '{DEFAULT_SEGMENT}' END"


RFM_SEGMENTS_SQL = f"""
WITH rfm AS ({RFM_SQL})
SELECT customer_id, recency_score, frequency_score, monetary_score, rfm_segment,
       {_segment_case_sql()} AS segment_name
FROM rfm
"""


def rfm_metrics(stg: DataFrame) -> DataFrame:
    """(customer_id, recency, frequency, monetary) per customer of the clean lines.

    The per-customer aggregate (one row per customer) is checkpointed once: the
    latest date is read from it, and the three score rankings that follow sample
    and sort it, so the invoice lines are scanned and de-duplicated only once.
    """
    ensure_checkpoint_dir(stg.sparkSession)
    per_customer = stg.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_ts"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("total_price").alias("monetary"),
    ).checkpoint(eager=True)
    latest = per_customer.select(F.max("last_ts")).scalar()
    return per_customer.select(
        "customer_id",
        F.datediff(F.to_date(latest), F.to_date("last_ts")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(38,4)").alias("monetary"),
    )


def rfm_scores(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """Add recency, frequency and monetary scores 1..buckets; higher is better.

    Recency ranks descending (recent customers score high), the others ascending;
    ties go by customer_id ascending.
    """
    cid = F.col("customer_id").asc()
    scored = global_ntile(metrics, [F.col("recency").desc(), cid], buckets, "recency_score")
    scored = global_ntile(scored, [F.col("frequency").asc(), cid], buckets, "frequency_score")
    scored = global_ntile(scored, [F.col("monetary").asc(), cid], buckets, "monetary_score")
    return scored


def rfm(stg: DataFrame, buckets: int = 5) -> DataFrame:
    """The RFM mart: metrics, the three scores and the three-digit segment code."""
    scored = rfm_scores(rfm_metrics(stg), buckets)
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "recency_score",
        "frequency_score",
        "monetary_score",
        F.concat(
            F.col("recency_score").cast("string"),
            F.col("frequency_score").cast("string"),
            F.col("monetary_score").cast("string"),
        ).alias("rfm_segment"),
    )


def segment_name(r: str = "recency_score", f: str = "frequency_score", m: str = "monetary_score"):
    """Column naming the lifecycle segment of the first matching rule."""
    R, Fc, M = F.col(r), F.col(f), F.col(m)
    env = {"R": R, "F": Fc, "M": M}
    expr = None
    for name, cond in SEGMENT_RULES:
        test = None
        for clause in cond.split(" AND "):
            var, op, val = clause.split()
            col, v = env[var], int(val)
            c = {"=": col == v, ">=": col >= v, "<=": col <= v}[op]
            test = c if test is None else (test & c)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def rfm_segments(rfm_df: DataFrame, keep_metrics: bool = False) -> DataFrame:
    """Add ``segment_name`` to the RFM mart; every customer gets exactly one name."""
    cols = ["customer_id"]
    if keep_metrics:
        cols += ["recency", "frequency", "monetary"]
    cols += ["recency_score", "frequency_score", "monetary_score", "rfm_segment"]
    return rfm_df.select(*cols, segment_name().alias("segment_name"))
