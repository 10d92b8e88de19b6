"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight. A target above
the source's own size is met with whole copies of all its documents first;
the rest is a sample without replacement: each document draws a random
number u, documents are ranked by the odds of u divided by the odds of their
inclusion probability, and the lowest ranks are taken until the words are
reached. A document's inclusion probability grows with its words, so long
documents, which show a model more context, are the likelier ones. Draws are hashes of the document id, so reruns agree.

No source is ever sorted in one task. Ranks fall into fixed ranges; word
totals per (source, range) locate the range where a source's sample ends,
and only the documents of that one range are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.common import stored, unit_hash, word_count

RANK_RANGES = 4096
BROADCAST_SOURCES = 10_000


def _importance(size: Column) -> Column:
    """Inclusion weight of a document of ``size`` words; one without words is drawn like one with a single word."""
    return F.greatest(size, F.lit(1)).cast("double")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Target words per source: ``totals`` has ``source`` and ``source_size``.

    Sources in code-point order (null last) take ``weights`` in turn and
    share ``share`` times all words. A target stops at ``max_repeats`` times
    its source; the excess goes to the others by weight. One row per source:
    the windows below run over that small table only.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    # Sources are filled from the tightest cap on; the first whose cap is not reached fixes the level of all later ones.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"),
                  F.col("level").alias("level")))).over(everything)["level"]
    return (rows.withColumn("target", F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def _rank(doc_id: Column, importance: Column, rate: Column, seed: int) -> Column:
    """Pareto rank mapped to 0..1: odds(u) / odds(inclusion probability), as ranking / (1 + ranking)."""
    u = unit_hash(F.lit(seed), doc_id)
    p = F.least(rate * importance, F.lit(1.0))
    ratio = (u / (1 - u)) * (1 - p) / p
    return F.when(p <= 0, F.lit(1.0)).otherwise(ratio / (1 + ratio))


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """How much of each source to take; one row per source.

    ``sizes`` has ``doc_id``, ``source``, ``size`` (words) and ``importance``
    (relative inclusion weight within the source, 1 for all documents alike).
    Columns: ``source, source_size, target, whole`` (copies of every
    document), ``rate`` (inclusion probability of one more copy at importance
    1), ``cut`` (last rank and id taken) and ``extra`` (one more document that
    fills what the cut left open).
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.sum(F.col("size") * F.col("importance")).alias("__weighted"))
    targets = source_targets(totals.select("source", "source_size"), weights, share, max_repeats)
    filled = F.col("target") / F.col("source_size")
    targets = (targets.join(totals.select(F.col("source").alias("__s"), "__weighted"), F.col("source").eqNullSafe(F.col("__s")))
               .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(filled)).otherwise(F.lit(0)).cast("int"))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
               .withColumn("rate", F.when(F.col("__weighted") > 0, F.col("rest") / F.col("__weighted")).otherwise(F.lit(0.0)))
               .drop("__s", "__weighted"))
    targets = stored(targets, "mix-targets")
    t = targets.select(F.col("source").alias("__s"), "rest", "rate")
    ranked = (sizes.where(F.col("size") > 0).join(t, F.col("source").eqNullSafe(F.col("__s")))
              .where("rest > 0").drop("__s")
              .withColumn("rank", _rank(F.col("doc_id"), F.col("importance"), F.col("rate"), seed))
              .withColumn("range", F.floor(F.col("rank") * RANK_RANGES).cast("int"))
              .select("source", "rest", "range", "rank", "doc_id", "size"))
    per_range = ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (per_range.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .select(F.col("source").alias("__s"), F.col("range").alias("__r"), "before"))
    # Only the documents of each source's last range are put in order; equal rows count together.
    inside = Window.partitionBy("source").orderBy("rank", "doc_id")
    edge = (ranked.join(last, F.col("source").eqNullSafe(F.col("__s")) & (F.col("range") == F.col("__r")))
            .withColumn("reached", F.col("before") + F.sum("size").over(inside)))
    cuts = edge.groupBy("source").agg(
        F.max(F.when(F.col("reached") <= F.col("rest"), F.struct("rank", "doc_id"))).alias("cut"),
        F.max(F.when(F.col("reached") <= F.col("rest"), F.col("reached"))).alias("reached"),
        F.max("before").alias("before"), F.max("rest").alias("rest"), F.max("range").alias("range"))
    cuts = stored(cuts.select(F.col("source").alias("__s"), "rest", (F.col("rest") - F.coalesce("reached", "before")).alias("gap"),
                              F.coalesce("cut", F.struct((F.col("range") / F.lit(float(RANK_RANGES))).alias("rank"),
                                                         F.lit(None).cast(sizes.schema["doc_id"].dataType).alias("doc_id"))).alias("cut")),
                  "mix-cuts")
    # One more document, the one whose size is closest to the words still open, if it brings the total nearer.
    later = (ranked.drop("rest").join(cuts, F.col("source").eqNullSafe(F.col("__s")))
             .where((F.struct("rank", "doc_id") > F.col("cut")) & (F.abs(F.col("size") - F.col("gap")) < F.col("gap"))))
    extra = (later.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "rank", "doc_id")).alias("e"))
             .select(F.col("source").alias("__x"), F.struct("e.rank", "e.doc_id").alias("extra")))
    return stored(targets.join(cuts.select("__s", "cut"), F.col("source").eqNullSafe(F.col("__s")), "left")
            .join(extra, F.col("source").eqNullSafe(F.col("__x")), "left")
            .select("source", "source_size", "target", "whole", "rate", "cut", "extra"), "mix-plan")


def apply_mix(docs: DataFrame, plan: DataFrame, importance: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with its source's plan columns and ``copies``, how often the mix takes each row.

    The plan has one row per source. Up to ``BROADCAST_SOURCES`` of them are
    sent to the documents; beyond that, adaptive execution plans the join.
    """
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    p = plan.select(*[F.col(c).alias(f"__mix_{c}") for c in plan.columns])
    rank = _rank(docs["doc_id"], F.lit(1.0) if importance is None else importance, F.col("__mix_rate"), seed)
    place = F.struct(rank.alias("rank"), docs["doc_id"].alias("doc_id"))
    more = F.coalesce(place <= F.col("__mix_cut"), F.lit(False)) | F.coalesce(place == F.col("__mix_extra"), F.lit(False))
    return (docs.join(p, docs["source"].eqNullSafe(F.col("__mix_source")), "left")
            .withColumn("__mix_copies", F.col("__mix_whole") + more.cast("int")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged.

    Needs ``doc_id``, ``source`` and ``text``; other columns pass through,
    whatever their names. Documents without words count 0 words and follow
    their source's draw. A null source is a source of its own. Rows that repeat
    with the same id are taken or left together. An empty table stays empty.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sizes.withColumn("importance", _importance(F.col("size"))), "mix-sizes")
    taken = apply_mix(docs, plan_mix(sizes, weights, share, max_repeats, seed), _importance(word_count(docs["text"])), seed)
    repeated = taken.where("__mix_copies > 0").withColumn("__mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("__mix_copies"))))
    return repeated.select(*[F.col(c) for c in docs.columns])


def mixed_words(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """Words the mix takes of every document, without copying texts.

    Columns ``doc_id, size, source_size, target, taken``.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sizes.withColumn("importance", _importance(F.col("size"))), "mix-sizes")
    taken = apply_mix(sizes, plan_mix(sizes, weights, share, max_repeats, seed), sizes["importance"], seed)
    return taken.select("doc_id", "size", F.col("__mix_source_size").alias("source_size"), F.col("__mix_target").alias("target"),
                        (F.col("__mix_copies") * F.col("size")).alias("taken"))
