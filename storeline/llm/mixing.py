"""Mix the sources of a corpus to target weights by temperature.

A source with a share p of all tokens gets a weight proportional to p^a. With
a = 1 the mix is the corpus as it is, with a = 0 all sources weigh the same. The
exponent is found by bisection: the flattest mix in which no source is repeated
too often, or the one of a wanted entropy. A token budget turns the weights into
whole passes over each source and a last partial one. Every pass visits the
source's blocks in a fresh random order; the last stops where its budget ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.tables import stored

BLOCKS = 1024
_POINTS = 15  # exponents tried in one pass over the source totals: four halvings at once


def n_tokens(text: Column) -> Column:
    """Number of words; 0 for a null or blank text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _bisect(totals: DataFrame, too_flat: Callable[[dict[str, float], float], bool], passes: int = 5) -> float:
    """The smallest exponent in 0..1 that is not too flat, from sums over the sources."""
    low, high = 0.0, 1.0
    for step in range(passes):
        tried = np.linspace(low, high, _POINTS + 2)
        share = F.col("share")
        sums = totals.agg(F.min("share").alias("least"), F.max("share").alias("most"), F.count("*").alias("n"), *[
            f(F.pow(share, F.lit(float(a))) * g).alias(f"{name}{i}") for i, a in enumerate(tried)
            for f, g, name in ((F.sum, F.lit(1.0), "z"), (F.sum, F.log(share), "s"))]).first()
        flat = [too_flat({"least": sums["least"], "most": sums["most"], "n": sums["n"], "z": sums[f"z{i}"], "s": sums[f"s{i}"]}, float(a))
                for i, a in enumerate(tried)]
        if step == 0 and not flat[0]:
            return 0.0
        last = max((i for i, f in enumerate(flat[:-1]) if f), default=0)
        low, high = float(tried[last]), float(tried[last + 1])
    return high


def source_weights(totals: DataFrame, *, budget_share: float | None = 1.0, max_repeats: float | None = 2.0,
                   entropy_share: float | None = None) -> DataFrame:
    """Add exponent, weight and repeats to (source, tokens).

    ``max_repeats`` bounds how often the most repeated source is read for a
    budget of ``budget_share`` times all tokens. ``entropy_share`` asks for that
    part of the highest possible entropy, log(number of sources). With both,
    the less flat mix wins; sources without tokens get no weight. Without a
    ``budget_share`` the budget is just large enough to read every source once.
    """
    def budget(z: float, most: float, a: float) -> float:
        return z * most ** (1 - a) if budget_share is None else budget_share

    all_tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = stored(totals.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(max(1, all_tokens)))))
    exponent = 0.0
    if all_tokens and max_repeats is not None:
        exponent = _bisect(shares, lambda m, a: budget(m["z"], m["most"], a) * m["least"] ** (a - 1) / m["z"] > max_repeats)
    if all_tokens and entropy_share is not None:
        exponent = max(exponent, _bisect(
            shares, lambda m, a: np.log(m["z"]) - a * m["s"] / m["z"] > entropy_share * np.log(m["n"]) + 1e-12))
    powered = shares.withColumn("power", F.pow("share", F.lit(exponent)))
    total, most = powered.agg(F.sum("power"), F.max("share")).first()
    total, most = total or 1.0, most or 1.0
    return (powered.withColumn("exponent", F.lit(exponent)).withColumn("weight", F.col("power") / F.lit(total))
            .withColumn("repeats", F.lit(budget(total, most, exponent)) * F.col("weight") / F.col("share"))
            .drop("power", "share"))


def _block(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("block")), F.lit(BLOCKS))


def _pass_plan(slim: DataFrame, weights: DataFrame) -> DataFrame:
    """Per source: whole passes, and where in the order of the last pass the budget ends.

    Block sums (``BLOCKS`` rows for each source) find the block in which it
    ends; only that block's documents are then put in order.
    """
    blocks = slim.groupBy("source", _block(F.col("doc_id")).alias("block")).agg(F.sum("tokens").alias("in_block"))
    quota = F.round(F.col("repeats") * F.col("tokens")).cast("bigint")
    plan = weights.withColumn("quota", quota).select(
        F.col("source").alias("name"), "weight", F.expr("int(quota div tokens)").alias("passes"),
        (F.col("quota") % F.col("tokens")).alias("rest"))
    ordered = (blocks.join(plan, F.col("source").eqNullSafe(F.col("name")))
               .withColumn("turn", F.xxhash64("block", "passes")))
    until = Window.partitionBy("name").orderBy("turn", "block")
    ends = (ordered.withColumn("upto", F.sum("in_block").over(until))
            .where("upto > rest").groupBy("name").agg(F.min_by(F.struct(
                "block", "turn", (F.col("rest") - F.col("upto") + F.col("in_block")).alias("left")), "upto").alias("end"))
            .select(F.col("name").alias("at"), "end.*"))
    inside = (slim.join(ends, F.col("source").eqNullSafe(F.col("at")) & (_block(F.col("doc_id")) == F.col("block")))
              .withColumn("key", F.xxhash64("doc_id", "turn")))
    cut = (inside.withColumn("upto", F.sum("tokens").over(Window.partitionBy("at").orderBy("key")))
           .where("upto <= left").groupBy("at").agg(F.max("key").alias("last_key")))
    return (plan.join(ends.withColumnRenamed("at", "end_of"), F.col("name").eqNullSafe(F.col("end_of")), "left")
            .join(cut, F.col("name").eqNullSafe(F.col("at")), "left")
            .select("name", "weight", "passes", F.col("turn").alias("end_turn"), "last_key"))


def mix_sources(documents: DataFrame, *, budget_share: float | None = 1.0, max_repeats: float | None = 2.0,
                entropy_share: float | None = None) -> DataFrame:
    """The documents as often as the mix reads them.

    Columns of ``documents`` plus weight (of the source), pass_number and the
    reading order within a pass: block_turn, then doc_turn. The budget is
    ``budget_share`` times the tokens of the input, or without one large enough
    to read every source once. A null source is a source
    of its own; documents without a word come along once with each whole pass;
    rows with the same doc_id are read together. Columns of the input that bear
    the name of an added one are replaced.
    """
    documents = documents.drop("weight", "pass_number", "block_turn", "doc_turn")
    slim = stored(documents.select("doc_id", "source", n_tokens(F.col("text")).alias("tokens")))
    weights = source_weights(slim.groupBy("source").agg(F.sum("tokens").alias("tokens")), budget_share=budget_share,
                             max_repeats=max_repeats, entropy_share=entropy_share)
    plan = stored(_pass_plan(slim, stored(weights)).select(F.struct("*").alias("_plan")))
    step = F.col("_plan")
    turn = F.xxhash64(_block(F.col("doc_id")), step["passes"])
    # in the last pass, blocks before the one where the budget ends are read whole
    in_rest = ((turn < step["end_turn"]) | (turn == step["end_turn"])
               & (F.xxhash64("doc_id", step["end_turn"]) <= F.coalesce(step["last_key"], F.lit(-(1 << 63)))))
    passes = step["passes"] + F.coalesce(in_rest, F.lit(False)).cast("int")
    read = (documents.join(plan, documents["source"].eqNullSafe(step["name"]))
            .withColumn("_passes", passes).where("_passes > 0")
            .withColumn("pass_number", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1))))
    block_turn = F.xxhash64(_block(F.col("doc_id")), F.col("pass_number"))
    return read.select(*[documents[c] for c in documents.columns], step["weight"].alias("weight"), "pass_number",
                       block_turn.alias("block_turn"), F.xxhash64("doc_id", block_turn).alias("doc_turn"))
