"""Mixing sources to target weights by entropy balancing.

Every source has a number of words to contribute.  Among all document rates
that meet these constraints and stay at or below ``MOST`` copies, entropy
balancing takes those closest to one copy each: ``min(MOST, exp(tilt * size))``
with one tilt per source.  The tilts solve a convex dual problem by Newton
steps, each one aggregation over the distinct sizes of all sources.  Rates
become whole copies by systematic rounding along the sizes, which keeps every
source within a fraction of its largest document of the target.

All of it is DataFrame work: no step gathers a source, or a size's documents,
in one task, and every table but the documents has a row per source or size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.texts import WORD
from murmur.session import materialize, shared_dir

MOST = 2
# Rates are whole numbers of this part, so that sums do not depend on their order.
UNIT = 1_000_000
# Places between two whole copies where rounding may start.
PHASES = 32
# A size's documents are ranked in so many parts.
PARTS = 256


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), total: float = 1.5) -> DataFrame:
    """``sources`` (``of``, ``source_size``) with ``target``: ``total`` times all sizes, shared by weight.

    Sources take the weights in turn, in the order of ``of``.  No target
    exceeds ``MOST`` times its source; the excess goes to the others by
    weight.  So a target is the lesser of that limit and ``level * weight``;
    the level follows from the sources in order of the level that fills them.
    One row per source: the windows run over that short table.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("of")) - 1, F.lit(len(weights))) + 1
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", "of").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sources.withColumns(
        {"weight": F.element_at(F.array(*map(F.lit, weights)), turn), "limit": MOST * F.col("source_size").cast("double")}
    ).withColumn("full_at", F.col("limit") / F.col("weight"))
    level = (total * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        ordered.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("of", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))
    )


def balance(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-7, most_steps: int = 100) -> DataFrame:
    """``sizes`` (``of``, ``size``, ``n``) with ``rate``, in units of ``1 / UNIT``; raises if a tilt does not settle.

    Each step solves the logarithm of the constraint, which is convex while no
    rate is at its limit; a step that would leave the bracket found so far
    halves it instead.
    """
    most = F.lit(float(MOST))
    shared_dir(sizes.sparkSession)
    state = (
        sizes.groupBy("of")
        .agg(F.greatest(F.max("size"), F.lit(1)).cast("double").alias("scale"),
             F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
        .join(targets, "of")
        .withColumn("high", F.log(most) * F.col("scale") / F.coalesce("least", F.lit(1)))
        .withColumn("tilt", F.when(F.col("target") >= MOST * F.col("source_size"), F.col("high")).otherwise(0.0))
        .select("of", "scale", "target", "tilt", (-F.col("high") - 100).alias("low"), "high", F.lit(False).alias("settled"))
        .checkpoint()
    )
    for _ in range(most_steps):
        words = F.col("n") * F.col("size") * F.col("tilted")
        sums = _tilted(sizes, state).groupBy("of").agg(
            F.sum(words).alias("words"),
            F.sum(F.when(F.col("tilted") < most, words * F.col("size") / F.col("scale"))).alias("slope"),
        )
        off = F.col("words") - F.col("target")
        newton = F.col("tilt") - F.log(F.try_divide("words", "target")) * F.try_divide("words", "slope")
        state = (
            state.join(sums, "of")
            .withColumns({
                "newton": newton,
                "settled": (F.abs(off) <= tolerance * F.col("target") + 1e-6) | (F.col("target") <= 0),
                "low": F.when(off < 0, F.col("tilt")).otherwise(F.col("low") * F.when(F.col("low") < 0, 2).otherwise(1)),
                "high": F.when(off > 0, F.col("tilt")).otherwise(F.col("high")),
            })
            .withColumn(
                "tilt",
                F.when(F.col("settled"), F.col("tilt"))
                .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .select("of", "scale", "target", "tilt", "low", "high", "settled")
            .checkpoint()
        )
        if state.filter(~F.col("settled")).isEmpty():
            rate = F.when(F.col("target") > 0, F.round(F.col("tilted") * UNIT)).otherwise(0).cast("long")
            return _tilted(sizes, state).select("of", "size", "n", rate.alias("rate"))
    raise RuntimeError(f"entropy balancing did not settle in {most_steps} steps")


def _tilted(sizes: DataFrame, state: DataFrame) -> DataFrame:
    rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(1.0)))
    return sizes.join(state, "of").withColumn("tilted", F.least(rate, F.lit(float(MOST))))


def mix_sources(
    docs: DataFrame, size: Column, source: str = "source", weights: tuple[float, ...] = (3.0, 1.0, 2.0), total: float = 1.5
) -> DataFrame:
    """``docs`` with ``mix``: a document's ``size``, ``source_size``, ``target`` and its ``copies`` (0 to ``MOST``).

    Sources in code-point order, null last as a source of its own, take the
    weights in turn; see ``share_targets``.  Documents without words get one
    copy where their source has a target above 0, else none.  The choice
    depends on the rows alone, so reruns agree; an existing column ``mix`` is
    replaced.
    """
    columns = [c for c in docs.columns if c != "mix"]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
        F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source).cast("string"))).alias("of"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*(F.col(f"`{c}`") for c in columns)).alias("order"),
    ).withColumn("part", F.pmod("order", F.lit(PARTS)))
    parts = materialize(rows.groupBy("of", "size", "part").agg(F.count("*").alias("n")))
    sizes = materialize(parts.groupBy("of", "size").agg(F.sum("n").alias("n")))
    targets = share_targets(sizes.groupBy("of").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")))

    smaller = Window.partitionBy("of").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    sooner = Window.partitionBy("of", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rates = balance(sizes, targets).withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(smaller), F.lit(0)))
    # Rounding starts at the phase that brings the source's words closest to its target.
    phases = [k * UNIT // PHASES for k in range(PHASES)]
    copies_of = lambda u: F.floor((F.col("before") + F.col("n") * F.col("rate") + u) / UNIT) - F.floor((F.col("before") + u) / UNIT)
    off = lambda u: F.abs(F.sum(F.col("size") * copies_of(u)) - F.first("target"))
    targets = targets.join(
        rates.join(targets, "of").groupBy("of").agg(
            F.array_min(F.array(*(F.struct(off(u).alias("off"), F.lit(u).alias("phase")) for u in phases)))["phase"].alias("phase")
        ), "of",
    )
    starts = (
        parts.withColumn("offset", F.coalesce(F.sum("n").over(sooner), F.lit(0)))
        .join(rates.drop("n"), ["of", "size"])
        .join(targets, "of")
        .select("of", "size", "part", "source_size", "target", "rate",
                (F.col("phase") + F.col("before") + F.col("offset") * F.col("rate")).alias("start"))
    )
    rank = F.row_number().over(Window.partitionBy("of", "size", "part").orderBy("order"))
    until = lambda k: F.floor((F.col("start") + k * F.col("rate")) / UNIT)
    mixed = rows.withColumn("rank", rank).join(starts, ["of", "size", "part"])
    copies = (until(F.col("rank")) - until(F.col("rank") - 1)).cast("int")
    return mixed.select(
        *(F.col("row")[c].alias(c) for c in columns), F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix")
    )
