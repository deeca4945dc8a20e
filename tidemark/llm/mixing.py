"""Sampling a corpus so that its tokens meet target shares by source, language and topic.

Iterative proportional fitting rakes the token totals of all (source, language, topic) cells until
every marginal matches its target; the raked weights become sampling probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"
# The share of all tokens that a sample holds, and how far it may fall so that scarce values meet their target.
KEEP = 0.5
LEAST_KEEP = 0.25
# The target mix of a training corpus. A value that isn't listed counts as "other".
TARGETS = {
    "source": {"src0": 0.2, OTHER: 0.8},
    "lang": {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.1, OTHER: 0.05},
    "topic": {"prose": 0.9, "table": 0.1},
}


@dataclass
class Mix:
    """Keep probability of each cell, and the marginal shares that sampling by them gives."""

    dimensions: list[str]
    probability: dict[tuple[str, ...], float]
    shares: dict[str, dict[str, float]]


def topic(text: Column) -> Column:
    """``table`` for text whose words are mostly split by bars, else ``prose``."""
    bars = F.regexp_count(text, F.lit(r" \| "))
    return F.when(3 * bars > tokens(text), "table").otherwise("prose")


def tokens(text: Column) -> Column:
    """The number of words, which stands for the token count. A null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def rake(totals: np.ndarray, targets: list[np.ndarray], keep: float = KEEP,
         rounds: int = 500, tolerance: float = 1e-9) -> np.ndarray:
    """Scale ``totals`` along each axis in turn until its sums are the targets.

    A target whose cells are all empty can't be met; the rest of that axis shares its part. No
    weight exceeds what its cell holds in a sample of the share ``keep``; where a target asks for
    more, its cells are used up and the shares come as near as they can.
    """
    weights = totals / totals.sum()
    most = weights / keep
    goals = []
    for axis, target in enumerate(targets):
        there = totals.sum(axis=tuple(a for a in range(totals.ndim) if a != axis)) > 0
        goal = np.where(there, target, 0.0)
        if not goal.sum():
            raise ValueError("no document has a value with a positive target")
        goals.append(goal / goal.sum())
    for _ in range(rounds):
        worst = 0.0
        for axis, goal in enumerate(goals):
            now = weights.sum(axis=tuple(a for a in range(totals.ndim) if a != axis))
            worst = max(worst, np.abs(now - goal).max())
            factor = np.divide(goal, now, out=np.zeros_like(goal), where=now > 0)
            weights = weights * factor.reshape([-1 if a == axis else 1 for a in range(totals.ndim)])
        weights = np.minimum(weights, most)
        if worst < tolerance:
            break
    return weights


def _cell(name: str, listed: dict[str, float]) -> Column:
    """The listed value of a row, or ``other``; where that isn't listed, the last value listed."""
    rest = OTHER if OTHER in listed else list(listed)[-1]
    return F.when(F.col(name).isin([v for v in listed if v != OTHER]), F.col(name)).otherwise(rest)


def fit_mix(docs: DataFrame, targets: dict[str, dict[str, float]] = TARGETS, keep: float = KEEP) -> Mix:
    """Rake the token totals of ``docs`` (columns ``tokens`` and one per target) to the targets.

    The table of cells is as large as the product of the target lists, whatever the corpus. A
    cell's probability is its raked share of the sample over the tokens it has. Where ``keep`` would use a
    cell up, less is kept, down to ``LEAST_KEEP``; a target still missed shows in ``Mix.shares``.
    """
    names = list(targets)
    cells = docs.groupBy(*[_cell(n, targets[n]).alias(n) for n in names]).agg(F.sum("tokens").alias("tokens")).collect()
    values = [list(targets[n]) for n in names]
    totals = np.zeros([len(v) for v in values])
    for row in cells:
        totals[tuple(v.index(row[n]) for n, v in zip(names, values))] = row["tokens"] or 0
    if not totals.sum():
        return Mix(names, {}, {n: {} for n in names})
    goals = [np.asarray(list(targets[n].values()), float) for n in names]
    free = rake(totals, goals, keep=1e-12)
    keep = min(keep, max(LEAST_KEEP, (totals[free > 0] / totals.sum() / free[free > 0]).min()))
    weights = rake(totals, goals, keep)
    chance = np.divide(weights * keep * totals.sum(), totals, out=np.zeros_like(totals), where=totals > 0)
    shares = {n: dict(zip(v, weights.sum(axis=tuple(a for a in range(len(names)) if a != i)).tolist()))
              for i, (n, v) in enumerate(zip(names, values))}
    return Mix(names, {tuple(v[k] for v, k in zip(values, at)): float(chance[at]) for at in np.ndindex(*totals.shape)}, shares)


def with_probability(docs: DataFrame, mix: Mix, targets: dict[str, dict[str, float]] = TARGETS) -> DataFrame:
    """Add each row's keep ``probability``; 1 in a corpus without tokens."""
    if not mix.probability:
        return docs.withColumn("probability", F.lit(1.0))
    table = F.create_map(*[F.lit(x) for cell, p in mix.probability.items() for x in ("\t".join(cell), p)])
    key = F.concat_ws("\t", *[_cell(n, targets[n]) for n in mix.dimensions])
    return docs.withColumn("probability", F.element_at(table, key))


def drawn(id_col: str = "doc_id", seed: int = 7) -> Column:
    """Whether a row is in the sample: a hash of its id, as a number from 0 to 1, against its probability."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 53)) / float(1 << 53) < F.col("probability")


def sample(docs: DataFrame, targets: dict[str, dict[str, float]] = TARGETS, keep: float = KEEP,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The sampled rows with the columns they had. The topic comes from the text, not from a column.

    A null source or language counts as "other". Null and empty texts have no tokens; they are drawn like
    the other rows of their cell. Rows that share an id are drawn together or not at all.
    """
    marked = docs.withColumnsRenamed({c: f"_{c}" for c in docs.columns})
    sizes = marked.withColumns({n: F.col(f"_{n}") for n in targets if n != "topic"}).withColumns(
        {"topic": topic(F.col(f"_{text_col}")), "tokens": tokens(F.col(f"_{text_col}"))})
    mix = fit_mix(sizes, targets, keep)
    return with_probability(sizes, mix, targets).where(drawn(f"_{id_col}")).select(
        [F.col(f"_{c}").alias(c) for c in docs.columns])


def mixed_documents(spark, base: str) -> DataFrame:
    """Every document's cell, tokens, keep probability and whether the sample has it."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", "source", "lang", topic(F.col("text")).alias("topic"), tokens(F.col("text")).alias("tokens"))
    return with_probability(docs, fit_mix(docs)).withColumn("sampled", drawn())
