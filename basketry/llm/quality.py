"""Quality rules: text statistics, fixed limits, and a decision list learned from labels.

Rules are learned by sequential covering. A rule grows by the threshold that separates the
rejected texts best, is pruned on rows it did not grow on, and takes the rows it covers out
of the data; then the next rule starts. The list becomes one ordered Spark conditional.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.hashing import seeded_hash, unit_interval
from basketry.llm import text
from basketry.llm.components import kept as written
from basketry.session import ship_package
from basketry.sources.tables import read_parquet, table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks"]
_SYMBOL, _CAPITAL, _DIGIT, _MARK = (np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>", range(65, 91), range(48, 58), b"!?"))

Rule = list[tuple[str, str, float]]


def _again(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each value occurs in its text, and whether this is a later time."""
    keys = text.mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, back, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return times[back], first[back] != np.arange(len(keys))


def _count(batches):
    for batch in batches:
        data, starts = text.utf8(batch.column("text"))
        for a, b in text.slices(starts):
            part, cuts = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]
            sums = text.byte_sums(part)
            first, end, owner = text.words(part, cuts)
            of = lambda rows: np.bincount(rows, minlength=b - a)
            between = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[cuts])
            ink = ~text.WHITE[part]
            windows, inside = text.window_hashes(text.stretch_hash(sums, first, end), owner, 3)
            at = np.flatnonzero(inside)
            at = at[_again(windows[at], owner[at])[0] > 1]
            covered = np.zeros(len(first) + 2, bool)
            for k in range(3):
                covered[at + k] = True
            begin = np.unique(np.concatenate((cuts[:-1][np.diff(cuts) > 0], np.flatnonzero(part[:-1] == 10) + 1)))
            stop = np.append(begin[1:], len(part))
            stop = stop - ((stop > begin) & (part[stop - 1] == 10)) if len(begin) else stop
            inked = np.concatenate(([0], np.cumsum(ink)))
            line = inked[stop] > inked[begin]
            begin, stop = begin[line], stop[line]
            home = np.searchsorted(cuts, begin, "right") - 1
            later = _again(text.stretch_hash(sums, begin, stop), home)[1]
            columns = {
                "n_words": of(owner),
                "word_chars": between(ink & ((part & 0xC0) != 0x80)),
                "n_symbols": between(_SYMBOL[part]),
                "n_dup_lines": of(home[later]),
                "n_repeat_words": of(owner[covered[: len(first)]]),
                "n_lines": of(home),
                "n_capitals": between(_CAPITAL[part]),
                "n_digits": between(_DIGIT[part]),
                "n_marks": between(_MARK[part]),
            }
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id").slice(a, b - a)} | {k: pa.array(v.astype(np.int64)) for k, v in columns.items()}
            )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; a null text counts as an empty one, with zeros."""
    ship_package(docs.sparkSession)
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_count, schema)


def shares() -> dict[str, Column]:
    """What the learned rules test: counts in relation to the size of the text."""
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": per("word_chars", "n_words"),
        "line_length": per("n_words", "n_lines"),
        "symbols": per("n_symbols", "word_chars"),
        "capitals": per("n_capitals", "word_chars"),
        "digits": per("n_digits", "word_chars"),
        "marks": per("n_marks", "word_chars"),
        "dup_lines": per("n_dup_lines", "n_lines"),
        "repeats": per("n_repeat_words", "n_words"),
    }


def _covers(rule: Rule, names: list[str], rows: np.ndarray) -> np.ndarray:
    hit = np.ones(len(rows), bool)
    for name, sign, bound in rule:
        column = rows[:, names.index(name)]
        hit &= column >= bound if sign == ">=" else column <= bound
    return hit


def _grown(names: list[str], rows: np.ndarray, bad: np.ndarray, most: int) -> Rule:
    """Add the threshold with the largest information gain until only rejected rows are left."""
    rule: Rule = []
    hit = np.ones(len(rows), bool)
    while len(rule) < most and bad[hit].any() and not bad[hit].all():
        p, n = bad[hit].sum(), hit.sum()
        best = (1e-9, None)
        for name, column in zip(names, rows.T):
            for bound in np.unique(np.quantile(column[hit], np.linspace(0, 1, 33))):
                for sign, test in ((">=", column >= bound), ("<=", column <= bound)):
                    inside = hit & test
                    q = bad[inside].sum()
                    if q:
                        gain = q * (np.log2(q / inside.sum()) - np.log2(p / n))
                        best = max(best, (gain, (name, sign, float(bound))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        hit = _covers(rule, names, rows)
    return rule


def learn_rules(names: list[str], rows: np.ndarray, bad: np.ndarray, most_rules: int = 12, most_tests: int = 4, precision: float = 0.8, seed: int = 1) -> list[Rule]:
    """Ordered rules, each a conjunction of thresholds, that find rejected rows.

    A third of the rows prunes. The list ends when a new rule is right less often than ``precision`` there.
    """
    rules: list[Rule] = []
    part = np.random.default_rng(seed).random(len(rows)) < 1 / 3
    left = np.ones(len(rows), bool)
    while len(rules) < most_rules and bad[left & ~part].any():
        rule = _grown(names, rows[left & ~part], bad[left & ~part], most_tests)
        test, truth = rows[left & part], bad[left & part]

        def worth(some: Rule) -> float:
            hit = _covers(some, names, test)
            return (2 * truth[hit].sum() - hit.sum()) / max(hit.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covers(rule, names, test)
        if not rule or not hit.any() or truth[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, names, rows)
    return rules


def as_condition(rules: list[Rule]) -> Column:
    """The list as one conditional expression: the number of the first rule that holds, from 1, or null."""
    columns = shares()
    out = None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for name, sign, bound in rule:
            holds &= columns[name] >= bound if sign == ">=" else columns[name] <= bound
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return F.lit(None).cast("int") if out is None else out


def judge(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Statistics, fixed limits and learned verdict for every document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0: reject); other columns
    are ignored. The rules are learned from about ``most_labelled`` labelled documents at most, chosen by a hash
    of ``doc_id``; the statistics cover every whole text. ``base_failed`` marks texts under 50 words, or with more
    than half of their words in repeated windows. ``rule`` is the first learned rule that rejects the text, and
    ``kept`` is true if neither does. Without usable labels there are no learned rules.
    """
    counted = written(text_statistics(docs), "statistics")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = most_labelled / max(known.count(), 1)
    known = known.where(unit_interval(seeded_hash(29, F.col("doc_id").cast("long"))) < share)
    columns = shares()
    sample = counted.join(known, "doc_id").select("doc_id", "quality", *(v.alias(k) for k, v in columns.items())).collect()
    sample.sort(key=lambda r: r["doc_id"])
    rows = np.array([r[2:] for r in sample], float).reshape(-1, len(columns))
    rules = learn_rules(list(columns), rows, np.array([r["quality"] == 0 for r in sample], bool))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed).withColumn("rule", as_condition(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark, folder: str) -> DataFrame:
    """Verdict on every document, learned from ``labels``."""
    verdict = judge(*(read_parquet(spark, table_path(folder, name)) for name in ("documents", "labels")))
    return verdict.select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule")
