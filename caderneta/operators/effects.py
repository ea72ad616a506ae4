"""Two-way ridge regression: estimate the effect of one factor while controlling for a second.

Within each group the model is `value = mean + effect[subject] + effect[control]`, fitted by least squares with an
L2 penalty on the effects. Each set of effects has a closed-form solution given the other. The alternating updates
use Chebyshev acceleration (Golub and Varga, 1961), which, unlike conjugate gradients, needs no group-wide sum
between iterations. Both sets of effects stay distributed, and the largest window partition is a single
control's rows, one per subject.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caderneta.functions.amounts import zero_if_null
from caderneta.operators.aggregates import aggregate_by
from caderneta.operators.bounded import BROADCAST_ROWS
from caderneta.operators.joins import lookup_join
from caderneta.session import materialize

_SUBJECT = ["group", "subject"]
_CONTROL = ["group", "control"]
_PASSES_PER_CHECK = 4
_MAX_CHECKS = 500
_ABSOLUTE_TOLERANCE = 1e-10


def compute_adjusted_means(
    observations: DataFrame, penalty: float, tolerance: float = 5e-4
) -> DataFrame:
    """Return the `observations` count, `raw_mean` and `adjusted_mean` for each group and subject.

    The input must have one `value` per `group`, `subject` and `control`, and `penalty` must be positive. The
    adjusted mean is the group mean plus the subject effect. Iteration continues until every adjusted mean is
    guaranteed to be within the relative `tolerance` of the exact solution.
    """
    rows = observations.withColumn(
        "peers", F.count("*").over(Window.partitionBy(*_CONTROL))
    ).persist()
    try:
        return _fit_effects(rows, penalty, tolerance)
    finally:
        rows.unpersist()


def _fit_effects(rows: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    size, control_size = F.count("*"), F.col("peers")
    error_factor = F.sum(control_size / (control_size + penalty)) / (size + penalty)
    subjects = materialize(
        aggregate_by(
            rows,
            _SUBJECT,
            {"size": size, "total": F.sum("value"), "carry": error_factor},
        )
    )
    # An unaccelerated iteration scales the maximum error by at most `contraction`, which bounds the remaining error.
    subject_count, contraction = subjects.agg(
        F.count("*"), zero_if_null(F.max("carry"))
    ).first()
    means = aggregate_by(subjects, ["group"], {"mean": F.sum("total") / F.sum("size")})
    state = lookup_join(subjects, means, ["group"]).withColumns(
        {"effect": F.lit(0.0), "step": F.lit(0.0)}
    )

    weights = _chebyshev_weights(contraction)
    adjusted_mean = F.col("mean") + F.col("effect")
    error_bound = F.max(F.abs("gap")) / (1 - contraction) + F.max(F.abs("step"))
    for _ in range(_MAX_CHECKS):
        for momentum, gain in itertools.islice(weights, _PASSES_PER_CHECK):
            effects = state.select(*_SUBJECT, "mean", "effect", "step")
            joined_df = lookup_join(
                rows,
                F.broadcast(effects) if subject_count <= BROADCAST_ROWS else effects,
                _SUBJECT,
            )
            state = _run_pass(joined_df, penalty, momentum, gain)
        state = materialize(state)
        if not state.agg(
            error_bound > tolerance * F.min(F.abs(adjusted_mean)) + _ABSOLUTE_TOLERANCE
        ).first()[0]:
            return state.select(
                *_SUBJECT,
                "observations",
                "raw_mean",
                adjusted_mean.alias("adjusted_mean"),
            )
    raise RuntimeError(
        f"The effects did not settle within {_MAX_CHECKS * _PASSES_PER_CHECK} passes"
    )


def _run_pass(
    rows: DataFrame, penalty: float, momentum: float, gain: float
) -> DataFrame:
    """Refit the control effects, then update each subject effect using the `gap` to its conditional optimum."""
    partial_residual = F.col("value") - F.col("mean") - F.col("effect")
    control_effect = F.sum(partial_residual).over(Window.partitionBy(*_CONTROL)) / (
        F.col("peers") + penalty
    )
    measures = {
        **{name: F.any_value(name) for name in ("mean", "effect", "step")},
        "observations": F.count("*"),
        "raw_mean": F.avg("value"),
        "residual": F.sum("residual"),
    }
    totals = aggregate_by(
        rows.withColumn("residual", partial_residual - control_effect),
        _SUBJECT,
        measures,
    )
    gap = (F.col("residual") - penalty * F.col("effect")) / (
        F.col("observations") + penalty
    )
    step = momentum * F.col("step") + gain * gap
    return totals.withColumns(
        {"gap": gap, "step": step, "effect": F.col("effect") + step}
    )


def _chebyshev_weights(contraction: float) -> Iterator[tuple[float, float]]:
    """Yield the (momentum, gain) weights for each iteration, given eigenvalues in [1 - contraction, 1]."""
    centre = 1 - contraction / 2
    radius = contraction / 2
    yield 0.0, 1 / centre
    damping = radius / centre
    while True:
        scale = 1 / (2 * centre - radius * damping)
        yield radius * scale * damping, 2 * scale
        damping = radius * scale
