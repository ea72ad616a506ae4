"""Transitions between arrears stages across consecutive month-end snapshots.

A student's stage is based on the age of their oldest overdue installment: 0 if there is none, 1 to 3 for up to
30, 60 and 90 days, and 4 beyond that.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta.functions.amounts import safe_divide
from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import drop_null_keys
from caderneta.operators.filters import filter_parseable
from caderneta.plans.history.runs import BRANCH_RUN_KEYS, compare_runs
from caderneta.plans.selections import exclude_interest
from caderneta.schemas import STUDENT_KEYS
from caderneta.sources.feeds import read_table

STAGE_DAYS = 30
CURED, LOST = 0, 4
OPEN_STAGES = (1, 2, 3)


def compute_stage_transitions(snapshots: DataFrame) -> DataFrame:
    """Return one row per student in arrears in either of two consecutive runs; `run_date` is the earlier run."""
    age = F.datediff("run_date", parse_date_lenient("data_vencimento"))
    arrears = filter_parseable(
        drop_null_keys(exclude_interest(snapshots), STUDENT_KEYS), age=age
    ).filter(F.col("age") > 0)
    with_stage = arrears.withColumn(
        "stage", F.least(F.ceil(F.col("age") / STAGE_DAYS), F.lit(LOST)).cast("int")
    )
    return compare_runs(with_stage, snapshots, ["codigo_aluno"], "stage", F.max).select(
        "branch_code",
        F.col("previous_run").alias("run_date"),
        F.coalesce("old", F.lit(CURED)).alias("from_stage"),
        F.coalesce("new", F.lit(CURED)).alias("to_stage"),
    )


def debt_roll_rates(snapshots: DataFrame) -> DataFrame:
    """Compute the count and share of students moving to each stage, per branch, run and starting stage."""
    counts = (
        compute_stage_transitions(snapshots)
        .groupBy(*BRANCH_RUN_KEYS, "from_stage", "to_stage")
        .agg(F.count("*").alias("students"))
    )
    stage_total = F.sum("students").over(
        Window.partitionBy(*BRANCH_RUN_KEYS, "from_stage")
    )
    return counts.withColumn("share", safe_divide("students", stage_total))


def compute_debt_cure_probabilities(snapshots: DataFrame) -> DataFrame:
    """Compute the probability of reaching stage 0 before stage 4 per branch and open stage, at historical roll rates.

    The Markov chain is solved exactly by state elimination: each open stage's inflow is redistributed in
    proportion to its outgoing transitions. Inflow to a stage with no outgoing transitions never cures.
    """
    stages = (CURED, *OPEN_STAGES, LOST)
    from_stage = F.col("from_stage")
    to_stage = F.col("to_stage")
    chain = (
        compute_stage_transitions(snapshots)
        .groupBy("branch_code")
        .agg(
            *(F.count_if(from_stage == i).alias(f"moves_{i}") for i in OPEN_STAGES),
            *(
                F.count_if((from_stage == i) & (to_stage == j)).alias(f"flow_{i}_{j}")
                for i in OPEN_STAGES
                for j in stages
            ),
        )
    )

    def get_flow(i: int, j: int) -> Column:
        return F.col(f"flow_{i}_{j}")

    for eliminated in OPEN_STAGES:
        remaining_stages = [j for j in stages if j == CURED or j > eliminated]
        outflow = sum(get_flow(eliminated, j) for j in remaining_stages)
        probabilities = {
            j: F.coalesce(
                safe_divide(get_flow(eliminated, j), outflow), F.lit(float(j == LOST))
            )
            for j in remaining_stages
        }
        chain = chain.withColumns(
            {
                f"flow_{eliminated}_{j}": probability
                for j, probability in probabilities.items()
            }
        )
        other_transitions = [
            (i, j) for i in OPEN_STAGES if i != eliminated for j in remaining_stages
        ]
        updated_flows = {
            f"flow_{i}_{j}": get_flow(i, j)
            + get_flow(i, eliminated) * get_flow(eliminated, j)
            for i, j in other_transitions
        }
        chain = chain.withColumns(updated_flows)

    stage_structs = [
        F.struct(
            F.lit(i).alias("stage"),
            F.col(f"moves_{i}").alias("moves"),
            F.least(get_flow(i, CURED), F.lit(1.0)).alias("cure_probability"),
        )
        for i in OPEN_STAGES
    ]
    return chain.select("branch_code", F.inline(F.array(*stage_structs))).filter(
        F.col("moves") > 0
    )


def debt_roll_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roll rates between arrears stages for consecutive month-end runs."""
    return debt_roll_rates(read_table(spark, data_dir, "debt_snapshots"))


def debt_cure_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that a debtor clears their debt before it passes 90 days, per branch and arrears stage."""
    return compute_debt_cure_probabilities(
        read_table(spark, data_dir, "debt_snapshots")
    )
