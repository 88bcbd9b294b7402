"""Web archives and a fixity audit of their replicas by hash trees.

Every record is hashed. Hashes of a range of offsets are hashed again, ranges are joined into
wider ranges, and so on up to one root for each file. Two replicas are compared from the
roots down, and only branches that differ are followed, so a sound file costs one comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import kept

RANGE_BYTES = 1 << 16
FAN_OUT = 16
PAGES_PER_FILE = 512


def archive_records(pages: DataFrame, pages_per_file: int = PAGES_PER_FILE) -> DataFrame:
    """Lay pages out as WARC response records: ``file``, ``offset`` in the file and the ``record`` itself.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null page is an empty one. A file holds a range of page ids.
    """
    body = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    file = F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / pages_per_file))
    records = pages.select("page_id", file.alias("file"), F.concat(F.encode(head, "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))
    before = Window.partitionBy("file").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("long")
    return records.select("file", offset.alias("offset"), "record")


def _leaves(records: DataFrame) -> DataFrame:
    """A hash for each offset; repeated rows at one offset are hashed together, in order."""
    one = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    rows = records.groupBy("file", F.col("offset").cast("long").alias("at")).agg(F.sort_array(F.collect_list(one)).alias("_all"))
    return rows.select("file", "at", F.when(F.size("_all") == 1, F.col("_all")[0]).otherwise(F.sha2(F.concat_ws("", "_all"), 256)).alias("hash"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Hash the nodes of each wider range in the order of their offsets."""
    part = F.sort_array(F.collect_list(F.struct("at", "hash")))
    named = F.transform(part, lambda x: F.concat_ws(":", x["at"].cast("string"), x["hash"]))
    return nodes.groupBy("file", F.floor(F.col("at") / width).alias("at")).agg(F.sha2(F.concat_ws("\n", named), 256).alias("hash"))


def hash_tree(records: DataFrame, depth: int) -> list[DataFrame]:
    """Levels of the tree from the records up; the last has one root for each file."""
    levels = [kept(_leaves(records), "leaves")]
    for level in range(depth):
        levels.append(kept(_parents(levels[-1], RANGE_BYTES if level == 0 else FAN_OUT), "hashes"))
    roots = _parents(levels[-1].select("file", "at", "hash"), 1 << 62)
    return [*levels, kept(roots, "hashes")]


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find the records in which two replicas differ.

    Both have ``file``, ``offset`` and ``record``; other columns are ignored. Returns ``file``, ``offset``, the two
    hashes and ``finding``: ``changed``, or ``missing`` in the left or right replica. Equal replicas, and two
    empty ones, give an empty result; a null record is hashed as an empty one.
    """
    longest = max((side.agg(F.max("offset")).first()[0] or 0) for side in (left, right))
    depth = 1
    while longest >= RANGE_BYTES * FAN_OUT ** (depth - 1) * FAN_OUT:
        depth += 1
    a, b = hash_tree(left, depth), hash_tree(right, depth)
    open_nodes = None
    for level in range(depth + 1, -1, -1):
        sides = []
        for tree, name in ((a, "left_hash"), (b, "right_hash")):
            nodes = tree[level].withColumnRenamed("hash", name)
            if open_nodes is not None:
                width = (1 << 62) if level == depth else RANGE_BYTES if level == 0 else FAN_OUT
                nodes = nodes.withColumn("_up", F.floor(F.col("at") / width)).join(open_nodes, ["file", "_up"], "left_semi").drop("_up")
            sides.append(nodes)
        differ = sides[0].join(sides[1], ["file", "at"], "full").where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))
        differ = kept(differ, "differences")
        open_nodes = differ.select("file", F.col("at").alias("_up"))
    finding = F.when(F.col("left_hash").isNull(), "missing left").when(F.col("right_hash").isNull(), "missing right").otherwise("changed")
    return differ.select("file", F.col("at").alias("offset"), "left_hash", "right_hash", finding.alias("finding"))
