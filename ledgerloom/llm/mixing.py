"""Mixing sources to target weights by capped water-filling, in built-in expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import unnest_input_columns, nest_input_columns
from ledgerloom.llm.sampling import uniform_hash
from ledgerloom.operators.joins import join_null_safe, lookup_join
from ledgerloom.operators.ordering import aggregate_preceding, number_rows
from ledgerloom.sources.scratch import persist_as_table, scratch_scope, stage


def word_count(text: Column | str = "text") -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """A `weight` for each `source`, taken from the cycle in code point order of the sources, null last."""
    sources = stage(documents.select("source").distinct(), "sources")
    numbered = number_rows(
        sources, [F.col("source").asc_nulls_last()], "number", start=0
    )
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[F.col("number") % len(cycle)].alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`: its share by `weight` of `budget` times the sum of all `source_size`s.

    Sources above `max_epochs` times their size are clamped there and the excess is shared again among the
    others, until none is above. If all are clamped the targets fall short of the budget.
    """
    weight = F.col("weight")
    cap = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        clamped = cap <= level * weight
        total, settled, open_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(clamped, cap))),
            F.sum(F.when(~clamped, weight)),
        ).first()
        if (
            not open_weight
            or (raised := (budget * total - settled) / open_weight) <= level
        ):
            return sources.withColumn("target", F.least(cap, level * weight))
        level = raised


@scratch_scope()
def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add to each document its `size`, its source's `source_size` and `target`, and the `copies` that the mix takes.

    `weights` has a `weight` per `source`; `size` defaults to the number of words. Every document is taken
    once per whole epoch of its source. For the fractional epoch, documents are taken in a seeded order of
    `doc_id` and `text` while they fit, and the last gap is closed with the smallest ones left. A source thus misses
    its target by at most half of such a document. Running totals are computed over ranges, on sizes only.

    The null source is a source like any other. One without a positive weight is not taken, and repeated
    weights add up. A null or empty text has size 0; a source of size 0 has target 0. Repeated rows count
    each time, tie in the order and are taken together. An empty table gives an empty plan. Other columns
    pass through, unless they bear a result's name.
    """
    size = word_count() if size is None else F.zeroifnull(size).cast("long")
    rows = nest_input_columns(
        documents,
        source=F.col("source"),
        size=size,
        draw=uniform_hash(seed, "doc_id", "text"),
    )
    sizes = stage(
        rows.groupBy("source", "draw", "size").agg(F.sum("size").alias("total")),
        "sizes",
    )
    weights = (
        weights.filter(F.nanvl("weight", F.lit(0.0)) > 0)
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("total").alias("source_size"))
    sources = join_null_safe(sources, weights, ["source"], "left")
    sources = stage(
        sources.withColumn("weight", F.zeroifnull(F.col("weight").cast("double"))),
        "sources",
    )
    targets = compute_source_targets(sources, budget, max_epochs).drop("weight")
    rules = persist_as_table(_compute_sampling_rules(sizes, targets), "mix")
    in_fraction = (F.col("draw") <= F.col("last_draw")) | (
        _filler_sort_key() <= F.col("last_filler")
    )
    copies = F.col("epochs") + F.when(in_fraction, 1).otherwise(0)
    results = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unnest_input_columns(
        lookup_join(rows, rules, ["source"], null_safe=True),
        results | {"copies": copies},
    )


def _filler_sort_key() -> Column:
    """The order in which documents close a gap. Empty ones cannot."""
    return F.when(F.col("size") > 0, F.struct("size", "draw"))


def _compute_sampling_rules(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's whole `epochs`, and the `last_draw` and `last_filler` that its fractional epoch takes."""
    before = F.col("before")
    total = F.col("total")
    gap = F.col("gap")
    rules = targets.withColumn(
        "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )
    rules = stage(
        rules.withColumn(
            "gap", F.col("target") - F.col("epochs") * F.col("source_size")
        ),
        "targets",
    )
    running = aggregate_preceding(sizes, ["source"], ["draw"], sums={"before": total})
    drawn = (
        lookup_join(running, rules, ["source"], null_safe=True)
        .filter((before + total <= gap) & (gap > 0))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"), F.sum(total).alias("drawn"))
    )
    after_drawing = {
        "gap": gap - F.zeroifnull("drawn"),
        "last_draw": F.coalesce("last_draw", F.lit(-1.0)),
    }
    rules = stage(
        join_null_safe(rules, drawn, ["source"], "left").withColumns(after_drawing),
        "gaps",
    )

    left = lookup_join(sizes, rules, ["source"], null_safe=True).filter(
        F.col("draw") > F.col("last_draw")
    )
    running = aggregate_preceding(
        left, ["source"], ["size", "draw"], sums={"before": total}
    )
    filled = (
        running.filter(before + total / 2 < gap)
        .groupBy("source")
        .agg(F.max(_filler_sort_key()).alias("last_filler"))
    )
    return join_null_safe(rules, filled, ["source"], "left")


def repeat_documents(plan: DataFrame) -> DataFrame:
    """The mix itself: each row of a plan `copies` times, with its `epoch` from 1."""
    return plan.filter(F.col("copies") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )
