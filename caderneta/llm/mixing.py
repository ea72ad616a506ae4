"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, choose those with the lowest relative entropy to
a uniform base rate. Each rate is the base rate times exp(tilt * size), capped at the maximum number of copies, where
the tilt is the Lagrange multiplier of the source's constraint. Long documents therefore absorb most of the adjustment.
The tilts are solved with Newton's method on the convex dual, and the rates are then rounded to integer copy counts.

The plan has one row per source and is applied with a join. As long as it is broadcast, texts are never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.llm.corpus import row_struct, text_or_empty, word_count
from caderneta.operators.joins import lookup_join
from caderneta.session import materialize

ROUNDING_BUCKETS = 1024
# Each source row takes at most 4 bytes per rounding bucket. Plans with more sources than this use a shuffle join.
BROADCAST_SOURCES = 10_000

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class MixPlan:
    """A solved mixing plan. `sources` has `source`, `source_size`, `target`, `tilt` and the `rounded_up` bucket ids."""

    sources: DataFrame
    source_count: int
    base_rate: float
    max_copies: int

    def apply(self, doc_sizes: DataFrame) -> DataFrame:
        """Append `source_size`, `target`, `rate` and `copies` to rows of `doc_id`, `source` and `size`."""
        with_rates = self.rated(doc_sizes)
        round_up = F.coalesce(
            F.array_contains("rounded_up", _rounding_bucket()), F.lit(False)
        )
        copies = F.floor("rate") + round_up.cast("long")
        return with_rates.select(
            *doc_sizes.columns, "source_size", "target", "rate", copies.alias("copies")
        )

    def rated(self, df: DataFrame) -> DataFrame:
        """Join each row to its source's plan columns and add its sampling `rate`."""
        exponent = F.least(
            F.col("tilt") * F.col("size"),
            F.lit(math.log(self.max_copies / self.base_rate) + 1),
        )
        rate = (
            F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
            .when(
                F.col("target") >= F.col("source_size") * self.max_copies,
                self.max_copies,
            )
            .otherwise(
                F.least(F.exp(exponent) * self.base_rate, F.lit(self.max_copies))
            )
        )
        sources = (
            F.broadcast(self.sources)
            if self.source_count <= BROADCAST_SOURCES
            else self.sources
        )
        return lookup_join(df, sources, ["source"]).withColumn("rate", rate)

    def with_sources(self, sources: DataFrame) -> "MixPlan":
        """Return a copy of the plan with new `sources`, eagerly materialized to the shared directory."""
        return replace(
            self,
            sources=materialize(
                sources.coalesce(self.source_count // BROADCAST_SOURCES + 1)
            ),
        )


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up each source's weight by name, defaulting to `others` for null or unlisted sources."""
    cases = [
        F.when(F.col("source") == source, float(weight))
        for source, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(others)))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last. Sorts one row per source."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(F.lit([float(weight) for weight in cycle]), source_index % len(cycle))


def compute_document_copies(
    docs: DataFrame, weight: Column, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target`, `rate` and `copies`.

    See `plan_mix` for the arguments. Null is treated as a separate source, and null or empty texts get zero copies.
    Texts are never truncated. All rows are counted, including duplicates and rows with a null id; rows with the same
    id, source and size get the same result. Other columns are ignored, and empty input gives an empty result.
    """
    doc_sizes = materialize(docs.select(*_doc_size_columns()))
    return plan_mix(doc_sizes, weight, budget, max_copies).apply(doc_sizes)


def mix_documents(
    docs: DataFrame, weight: Column, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Emit each row, unchanged, once per copy assigned by `compute_document_copies`."""
    plan = plan_mix(
        materialize(docs.select(*_doc_size_columns())), weight, budget, max_copies
    )
    with_copies = plan.apply(docs.select(*_doc_size_columns(), row_struct()))
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def plan_mix(
    doc_sizes: DataFrame, weight: Column, budget: float, max_copies: int
) -> MixPlan:
    """Compute the mixing plan for rows of `doc_id`, `source` and `size`.

    Allocates `budget` times the total word count in proportion to `weight`, an expression over `source` and
    `source_size`. Each target is capped at `max_copies` times its source's size, and the excess is redistributed.
    """
    if budget <= 0 or max_copies < 1:
        raise ValueError(
            "The budget must be positive, and at least one copy must be allowed"
        )
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    source_sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted_sources = materialize(source_sizes.withColumn("weight", weight))
    sources = _with_targets(weighted_sources, budget, max_copies)
    plan = MixPlan(
        sources, weighted_sources.count(), min(budget, max_copies), max_copies
    )
    return _round_rates(_solve_tilts(plan, histogram), doc_sizes)


def _doc_size_columns() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), word_count(text_or_empty()).alias("size")]


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources use up the budget."""
    capacity = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, weight * level).alias("target"),
            )
        level = next_level


def _solve_tilts(plan: MixPlan, histogram: DataFrame) -> MixPlan:
    """Run Newton's method on the dual (diagonal Hessian), falling back to bisection if a step leaves the bracket."""
    tilt = F.col("tilt")
    excess = F.col("excess")
    target = F.col("target")
    min_tilt = F.least(
        F.lit(0.0), F.log(F.try_divide(target, F.col("source_size") * plan.base_rate))
    )
    initial_state = {
        "tilt": F.lit(0.0),
        "low": min_tilt,
        "high": F.lit(math.log(plan.max_copies / plan.base_rate)),
    }
    plan = replace(plan, sources=plan.sources.withColumns(initial_state))

    expected = F.col("words") * F.col("rate")
    slope = F.when(F.col("rate") < plan.max_copies, expected * F.col("size"))
    converged = F.abs(excess) <= F.greatest(target * _TOLERANCE, F.lit(0.01))
    low = F.when(excess < 0, tilt).otherwise(F.col("low"))
    high = F.when(excess > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(excess, F.col("curvature"))
    next_tilt = (
        F.when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        by_source = plan.rated(histogram).groupBy(
            "source", "source_size", "target", *initial_state
        )
        moments = by_source.agg(
            (_decimal_sum(expected) - target).alias("excess"),
            _decimal_sum(slope).alias("curvature"),
        )
        plan = plan.with_sources(
            moments.withColumns({"tilt": next_tilt, "low": low, "high": high})
        )
        if plan.sources.filter(~converged).isEmpty():
            return plan
    raise ArithmeticError(f"The tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _decimal_sum(value: Column) -> Column:
    # Decimal sums are order-independent, so reruns produce identical copy counts.
    return F.sum(value.cast("decimal(38,6)")).cast("double")


def _rounding_bucket() -> Column:
    """Return a document's priority bucket for rounding up (Pareto sampling). Larger fractions tend to sort first."""
    fraction = F.col("rate") - F.floor("rate")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 12) + 0.5) / 2**52
    down_weight = uniform * (1 - fraction)
    up_weight = (1 - uniform) * fraction
    return F.when(
        fraction > 0,
        F.floor(down_weight / (down_weight + up_weight) * ROUNDING_BUCKETS).cast("int"),
    )


def _round_rates(plan: MixPlan, doc_sizes: DataFrame) -> MixPlan:
    """Round all rates down, then round whole buckets up in order, to within half a bucket of each source's target.

    A bucket that would overshoot the target is skipped, unless the remaining buckets would undershoot it by more.
    """
    source_cols = ["source", "source_size", "target", "tilt"]
    by_bucket = plan.rated(doc_sizes).groupBy(
        *source_cols, _rounding_bucket().alias("lot")
    )
    buckets = by_bucket.agg(
        F.sum("size").alias("words"),
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
    )
    has_bucket = F.col("lot").isNotNull()
    queues = buckets.groupBy(*source_cols).agg(
        F.sort_array(
            F.collect_list(F.when(has_bucket, F.struct("lot", "words")))
        ).alias("queue"),
        (F.col("target") - F.sum("certain")).alias("wanted"),
        F.sum(F.when(has_bucket, F.col("words"))).alias("waiting"),
    )

    def make_state(deficit: Column, remaining: Column, selected: Column) -> Column:
        return F.struct(
            deficit.alias("wanted"), remaining.alias("waiting"), selected.alias("taken")
        )

    def update(acc: Column, bucket: Column) -> Column:
        deficit = acc["wanted"]
        remaining = acc["waiting"] - bucket["words"]
        should_round_up = bucket["words"] - deficit <= F.greatest(
            deficit - remaining, F.lit(0.0)
        )
        with_bucket = make_state(
            deficit - bucket["words"],
            remaining,
            F.array_append(acc["taken"], bucket["lot"]),
        )
        return F.when(should_round_up, with_bucket).otherwise(
            make_state(deficit, remaining, acc["taken"])
        )

    initial = make_state(
        F.col("wanted"), F.col("waiting"), F.array().cast("array<int>")
    )
    return plan.with_sources(
        queues.select(
            *source_cols,
            F.aggregate("queue", initial, update)["taken"].alias("rounded_up"),
        )
    )
