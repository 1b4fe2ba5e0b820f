"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the copies that the mix takes of it on average.
Among all rates of at most ``MOST_COPIES`` that give each source its target of
words, entropy balancing picks those closest to one in relative entropy: the
exponential of a source's multiplier times the document's size (relative to
the source's mean size). Newton iterations solve for the multipliers; they run
over counts of documents by source and size. The rates are then rounded to
whole copies: the fraction is drawn from a hash of the id, and the bar for it
is set for each source so that its words come out at its target.

Null texts and texts without words have size zero and are taken once. A null
source is a source of its own. Sources without words have target zero.
Repeated rows with one id get the same number of copies. Other columns are
kept or ignored as each function says.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartlytics.llm.storage import written

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Newton stops when every source is within this share of its target.
TOLERANCE = 1e-4
MOST_ITERATIONS = 40
#: Steps in which the bar for rounding can be set.
_BARS = 1 << 14
#: Beyond this exponent every rate is at the cap, and below its negative next to none.
_SURE = 20.0


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of anything but space and \\t \\n \\v \\f \\r."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Columns source, source_size, target from columns source, source_size.

    Sources in code point order, null last, weigh ``weights`` in turn. A target
    stops at MOST_COPIES times its source's size; what is over is shared again
    by weight until no target is above. That is the same as one level L with
    targets min(cap, L x weight), found from running sums over the sources in
    order of cap / weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * MOST_COPIES
    ranked = sizes.withColumn("weight", turn).withColumns({"cap": cap, "full_at": cap / F.col("weight")})
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    up_to = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(up_to), F.lit(0))) / F.sum("weight").over(onward)
    # The level is that of the first source, in this order, that it does not fill.
    levels = ranked.withColumn("level", level)
    chosen = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.withColumn("chosen", chosen).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("chosen") * F.col("weight")).alias("target"))


def _rate() -> Column:
    """Copies that a document gets on average; all it can in a source whose target stands at the cap."""
    exponent = F.col("multiplier") * F.col("relative")
    return F.when(F.col("full") | (exponent >= math.log(MOST_COPIES)), F.lit(float(MOST_COPIES))).otherwise(F.exp(exponent))


def balance(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds multiplier to ``targets``, from ``histogram`` (source, size, documents).

    Newton's method on the convex dual, whose slope for a source is its words
    at the current rates less its target. Steps are kept within bounds that
    close in on the solution, so the iteration cannot run away. At the first
    bounds every document has the most copies, or next to none. Sources whose
    target stands at the cap, or that have no words, need no step.
    """
    stats = (histogram.groupBy("source").agg(F.sum("documents").alias("all_documents"),
                                             F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest"))
             .withColumnRenamed("source", "of"))
    widest = _SURE * F.col("mean") / F.coalesce("smallest", F.lit(1))
    state = written(targets.join(stats, F.col("source").eqNullSafe(F.col("of")))
                    .withColumn("mean", F.greatest(F.col("source_size") / F.col("all_documents"), F.lit(1e-9)))
                    .withColumn("full", F.col("target") >= F.col("source_size") * MOST_COPIES)
                    .select("source", "source_size", "target", "mean", "full", F.lit(0.0).alias("multiplier"),
                            (-widest).alias("low"), widest.alias("high"), (~F.col("full")).alias("off")), "mix-rates")
    for _ in range(MOST_ITERATIONS):
        if not state.where("off").head(1):
            break
        now = state.where("off").select(F.col("source").alias("of"), "mean", "full", "multiplier")
        at = (histogram.join(now, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("relative", F.col("size") / F.col("mean")).withColumn("rate", _rate()))
        mass = F.col("documents") * F.col("size") * F.col("rate")
        sums = at.groupBy("of").agg(F.sum(mass).alias("words"),
                                    F.sum(F.when(F.col("rate") < MOST_COPIES, mass * F.col("relative")).otherwise(0.0)).alias("bend"))
        gap = F.col("words") - F.col("target")
        newton = F.col("multiplier") - gap / F.greatest(F.col("bend"), F.lit(1e-9))
        moved = (state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
                 .withColumn("off", F.coalesce(F.abs(gap) > TOLERANCE * F.greatest(F.col("target"), F.lit(1.0)), F.lit(False)))
                 .withColumn("low", F.when(F.col("off") & (gap < 0), F.col("multiplier")).otherwise(F.col("low")))
                 .withColumn("high", F.when(F.col("off") & (gap > 0), F.col("multiplier")).otherwise(F.col("high")))
                 .withColumn("step", F.when((newton > F.col("low")) & (newton < F.col("high")), newton)
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .withColumn("multiplier", F.when(F.col("off"), F.col("step")).otherwise(F.col("multiplier"))))
        # Read back from a file, the state has its true size: its plan stays short, and small states are broadcast.
        state = written(moved.select(state.columns), "mix-rates")
    return state


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Columns doc_id, source, size, source_size, target, copies, one row per document."""
    rows = docs.select("doc_id", F.col("source").cast("string"), word_count().alias("size")).checkpoint()
    histogram = rows.groupBy("source", "size").agg(F.count("*").alias("documents")).checkpoint()
    sizes = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    rates = balance(histogram, source_targets(sizes, weights)).select(
        F.col("source").alias("of"), "source_size", "target", "mean", "full", "multiplier")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rated = (rows.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("relative", F.col("size") / F.col("mean")).withColumn("rate", _rate())
             .withColumn("whole", F.floor("rate"))
             # A document gets one more copy when its bar lies under its source's, which is about zero.
             .withColumn("bar", F.when(F.col("whole") >= MOST_COPIES, F.lit(None))
                         .otherwise(F.round((draw - (F.col("rate") - F.col("whole"))) * _BARS).cast("int"))))
    # For each source, the bar at which its words come closest to the target; none may be best.
    more = F.when(F.col("bar").isNotNull(), F.col("size")).otherwise(0)
    source, none = Window.partitionBy("source"), F.lit(-2 * _BARS)
    bars = (rated.groupBy("source", "bar").agg(F.sum(F.col("whole") * F.col("size")).alias("sure"), F.sum(more).alias("more"),
                                               F.first("target").alias("target"))
            .withColumn("short", F.col("target") - F.sum("sure").over(source))
            .withColumn("miss", F.abs(F.col("short") - F.sum("more").over(source.orderBy("bar")))))
    best = written(bars.groupBy("source").agg(F.min(F.struct("miss", F.coalesce("bar", none).alias("bar"))).alias("best"),
                                       F.abs(F.first("short")).alias("without"))
            .select(F.col("source").alias("of"),
                    F.when(F.col("without") <= F.col("best.miss"), none).otherwise(F.col("best.bar")).alias("best")), "mix-bars")
    extra = F.when(F.col("bar") <= F.col("best"), 1).otherwise(0)
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("whole") + extra).cast("int")
    return _closest(rated.join(best, F.col("source").eqNullSafe(F.col("of")))
                    .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")).checkpoint())


def _closest(mixed: DataFrame) -> DataFrame:
    """Adds or removes one copy of the document in each source that brings its words closest to the target."""
    cells = mixed.groupBy("source", "size", "copies").agg(
        F.first("target").alias("target"), F.count("*").alias("documents"), F.min("doc_id").alias("doc_id"))
    short = F.first("target").over(Window.partitionBy("source")) - F.sum(
        F.col("documents") * F.col("size") * F.col("copies")).over(Window.partitionBy("source"))
    change = F.when(short > 0, F.when(F.col("copies") < MOST_COPIES, 1)).otherwise(F.when(F.col("copies") > 0, -1))
    best = written(cells.select("source", "size", "doc_id", F.abs(short).alias("short"), change.alias("change"))
            .where("change is not null and doc_id is not null and abs(short - size) < short")
            .groupBy("source").agg(F.min(F.struct(F.abs(F.col("short") - F.col("size")), "size", "doc_id", "change")).alias("best"))
            .select(F.col("best.doc_id").alias("changed_id"), F.col("source").alias("changed_source"), F.col("best.change").alias("change")), "mix-changes")
    return (mixed.join(best, (F.col("doc_id") == F.col("changed_id")) & F.col("source").eqNullSafe(F.col("changed_source")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("copies") + F.coalesce("change", F.lit(0))).cast("int").alias("copies")))


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, columns unchanged."""
    # Stand for the id and the copies; longer than any other column's name.
    of, each = ("_".join([name, *docs.columns]) for name in ("of", "copy"))
    copies = (mix_sources(docs, weights).where("copies > 0").groupBy(F.col("doc_id").alias(of))
              .agg(F.sequence(F.lit(1), F.max("copies")).alias(each)))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col(f"`{of}`")))
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(F.col(f"`{each}`")).alias(each)).drop(each))
