"""Find the same people in two lists that share no identifier.

Every fact that both people state speaks for or against a pair: by the logarithm
of how much likelier the agreement (or the difference) is for one person than for
two.  Both likelihoods are learnt from the lists themselves.

* How often two different people agree is counted exactly over all pairs, from the
  number of people with each value on either side.
* How often one person's facts agree is learnt by expectation-maximisation from the
  pairs that share one of the ``blocks``.  They are reduced to counts per pattern of
  agreements first, so learning takes the same little time for lists of any length.

People with equal facts are compared once.  A pair's probability takes its rivals
into account: somebody who equals two people of the other list is neither of them
for certain.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.session import run_dir

MISSING, DIFFERENT, EQUAL = range(3)
ROUNDS = 500


def one_row_per_person(rows: DataFrame, person: str, facts: Sequence[str]) -> DataFrame:
    """``person`` and its facts as text in lower case; a fact is NULL if it is blank or contradicts itself."""
    text = {f: F.nullif(F.lower(F.trim(F.col(f).cast("string"))), F.lit("")) for f in facts}
    return rows.groupBy(F.col(person).alias("person")).agg(
        *[F.when(F.min(t) == F.max(t), F.min(t)).alias(f) for f, t in text.items()])


def chance_agreement(left: DataFrame, right: DataFrame, facts: Sequence[str]) -> list[float]:
    """Share of all pairs of people stating a fact that agree in it, for every fact."""
    def values(people: DataFrame, name: str) -> DataFrame:
        stated = F.inline(F.array(*[F.struct(F.lit(n).alias("fact"), F.col(f).alias("value")) for n, f in enumerate(facts)]))
        return people.select(stated).where(F.col("value").isNotNull()).groupBy("fact", "value").agg(
            F.count(F.lit(1)).cast("double").alias(name))

    both = values(left, "l").join(values(right, "r"), ["fact", "value"], "full")
    shares = {row.fact: row.share for row in both.groupBy("fact").agg(
        (F.sum(F.col("l") * F.col("r")) / (F.sum("l") * F.sum("r"))).alias("share")).collect()}
    return [shares.get(n) or 0.0 for n in range(len(facts))]


def _pattern(facts: Sequence[str]) -> Column:
    """What two people's facts say, as one number with a digit to base 3 per fact."""
    digit = [F.when(F.col(f"l.{f}") == F.col(f"r.{f}"), EQUAL).when(F.col(f"l.{f}") != F.col(f"r.{f}"), DIFFERENT)
             .otherwise(MISSING) * F.lit(3 ** n) for n, f in enumerate(facts)]
    return reduce(Column.__add__, digit).cast("long")


def _candidates(left: DataFrame, right: DataFrame, facts: Sequence[str], blocks: Sequence[Sequence[str]]) -> DataFrame:
    """Pairs of profiles that agree in all facts of a block, each pair once."""
    def agree(block: Sequence[str]) -> Column:
        return reduce(Column.__and__, [F.col(f"l.{f}") == F.col(f"r.{f}") for f in block])

    found = []
    for n, block in enumerate(blocks):
        earlier = [~F.coalesce(agree(b), F.lit(False)) for b in blocks[:n]]
        found.append(left.alias("l").join(right.alias("r"), reduce(Column.__and__, earlier, agree(block))).select(
            F.col("l.profile").alias("left"), F.col("r.profile").alias("right"), F.col("l.people").alias("left_people"),
            F.col("r.people").alias("right_people"), _pattern(facts).alias("pattern")))
    return reduce(DataFrame.unionByName, found)


def learn_weights(patterns: np.ndarray, pairs: np.ndarray, chance: Sequence[float], left: int, right: int) -> np.ndarray:
    """Log-odds a fact adds (row) when missing, different or equal (column); a last row holds the odds at the start.

    ``pairs`` counts the candidate pairs of each pattern; ``left`` and ``right`` people
    are in the lists.
    """
    everyone = float(left) * right
    digits = patterns[:, None] // 3 ** np.arange(len(chance)) % 3
    by_chance = np.clip(chance, 1 / everyone, 0.999)
    same, matches = np.full(len(chance), 0.9), 0.5 * min(left, right)
    for _ in range(ROUNDS):
        weights = np.stack([np.zeros(len(chance)), np.log((1 - same) / (1 - by_chance)), np.log(same / by_chance)], axis=1)
        start = np.log(matches / (everyone - matches + 1))
        odds = start + weights[np.arange(len(chance)), digits].sum(axis=1)
        share = pairs / (1 + np.exp(-odds))
        stated = (share[:, None] * (digits != MISSING)).sum(axis=0)
        # one agreement and one difference too many keep both possible
        better = ((share[:, None] * (digits == EQUAL)).sum(axis=0) + 1) / (stated + 2)
        settled = np.abs(better - same).max() < 1e-9
        same, matches = better, np.clip(share.sum(), 1e-3, min(left, right))
        if settled:
            break
    return np.vstack([weights, [start, 0, 0]])


def _log_odds(weights: np.ndarray) -> Column:
    digit = lambda n: (F.floor(F.col("pattern") / F.lit(3 ** n)) % 3 + 1).cast("int")
    each = [F.element_at(F.array(*map(F.lit, row.tolist())), digit(n)) for n, row in enumerate(weights[:-1])]
    return reduce(Column.__add__, each, F.lit(float(weights[-1, 0])))


def link_people(left: DataFrame, right: DataFrame, facts: Sequence[str], blocks: Sequence[Sequence[str]],
                least_probability: float) -> DataFrame:
    """``left, right, probability`` of the people who are probably the same.

    Both lists have one row per ``person`` with its facts as text (see
    ``one_row_per_person``).  The persons' own names play no part.  Lists without
    rows or without candidates give no pairs.
    """
    spark, folder = left.sparkSession, run_dir(left.sparkSession, "linkage")

    def saved(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def profiles(name: str, people: DataFrame) -> DataFrame:
        grouped = people.groupBy(*facts).agg(F.min("person").alias("profile"), F.count(F.lit(1)).alias("people"))
        return saved(name, grouped)

    sides = [profiles("left", left), profiles("right", right)]
    sizes = [side.agg(F.coalesce(F.sum("people"), F.lit(0))).first()[0] for side in sides]
    pairs = saved("pairs", _candidates(*sides, facts, blocks))
    counts = pairs.groupBy("pattern").agg(F.sum(F.col("left_people") * F.col("right_people")).alias("pairs")).collect()
    if not counts:
        return pairs.select("left", "right", F.lit(0.0).alias("probability"))
    weights = learn_weights(np.array([c.pattern for c in counts]), np.array([float(c.pairs) for c in counts]),
                            chance_agreement(left, right, facts), *sizes)
    odds = pairs.withColumn("odds", F.exp(_log_odds(weights)))
    of_left = odds.groupBy("left").agg(F.sum(F.col("odds") * F.col("right_people")).alias("left_odds"))
    of_right = odds.groupBy("right").agg(F.sum(F.col("odds") * F.col("left_people")).alias("right_odds"))
    rivals = F.col("left_odds") + F.col("right_odds") - F.col("odds")
    # of several people with equal facts none can be told apart, so no pair of theirs is listed
    return (odds.where("left_people = 1 and right_people = 1").join(of_left, "left").join(of_right, "right")
            .select("left", "right", (F.col("odds") / (1 + rivals)).alias("probability"))
            .where(F.col("probability") >= least_probability))
