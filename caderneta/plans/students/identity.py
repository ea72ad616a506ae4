"""Entity resolution for student codes, by fuzzy name matching or by shared document numbers and email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import zero_if_null
from caderneta.functions.text import (
    normalize_document_number,
    normalize_name,
    normalize_email,
)
from caderneta.operators.aggregates import (
    distinct_rows,
    aggregate_by,
    drop_null_keys,
    union_by_name,
)
from caderneta.operators.columns import with_columns_no_pushdown
from caderneta.operators.components import connected_components
from caderneta.operators.joins import join_salted, lookup_join, collect_salts, with_salt
from caderneta.schemas import STUDENT_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_table, read_tables

_SIDES = ("one", "other")


def duplicate_student_candidates(enrollments: DataFrame) -> DataFrame:
    """Return pairs of students in the same branch whose latest normalized names are within edit distance 1.

    To avoid comparing students pairwise, distinct names are matched with an equi-join and only the matches
    are joined back to their students, so the cost scales with the number of output pairs.
    """
    latest_names = aggregate_by(
        drop_null_keys(enrollments, ["nome"]),
        STUDENT_KEYS,
        {"nome": F.max_by("nome", "row_id")},
    )
    normalized = with_columns_no_pushdown(
        latest_names, name=normalize_name("nome")
    ).filter(F.col("name") != "")
    students = materialize(
        with_salt(normalized.select(*STUDENT_KEYS, "name"), "codigo_aluno")
    )

    pairs = _find_similar_names(students)
    for side in _SIDES:
        side_students = students.withColumn(
            side, F.struct("codigo_aluno", "name")
        ).withColumnRenamed("name", f"{side}_name")
        pairs = join_salted(
            pairs,
            side_students,
            ["branch_code", f"{side}_name"],
            f"{side}_slices",
            "inner",
        )
    unique_pairs = pairs.filter(
        (F.col("distance") == 1) | (F.col("one") < F.col("other"))
    )
    ordered_pair = {"a": F.least(*_SIDES), "b": F.greatest(*_SIDES)}
    return unique_pairs.select(
        "branch_code",
        *(
            student["codigo_aluno"].alias(f"codigo_{suffix}")
            for suffix, student in ordered_pair.items()
        ),
        *(
            student["name"].alias(f"name_{suffix}")
            for suffix, student in ordered_pair.items()
        ),
        "distance",
    )


def _find_similar_names(students: DataFrame) -> DataFrame:
    """Return name pairs at edit distance 1 per branch, plus a self-pair for each name shared by multiple students."""
    names = aggregate_by(
        students,
        ["branch_code", "name"],
        {"slices": collect_salts(), "students": F.count("*")},
    )
    names = materialize(names.withColumn("id", F.xxhash64("branch_code", "name")))
    left, right = (
        names.select(
            "branch_code",
            *(
                F.col(column).alias(f"{side}_{column}")
                for column in ("id", "name", "slices")
            ),
        )
        for side in _SIDES
    )
    candidates = (
        _find_candidate_pairs(names)
        .union(names.filter(F.col("students") > 1).select("id", "id"))
        .distinct()
    )
    name_pairs = candidates.join(left, "one_id").join(
        right, ["branch_code", "other_id"]
    )
    return name_pairs.withColumn(
        "distance", F.levenshtein("one_name", "other_name", 1)
    ).filter(F.col("distance") >= 0)


def _find_candidate_pairs(names: DataFrame) -> DataFrame:
    """Generate candidate pairs of name IDs using symmetric delete matching.

    Two names are one edit apart only if they are equal after deleting at most one character from each. These
    variants are joined by hash. Only names a single deletion away from a variant can share it, so the matches
    per join key are bounded by name length and alphabet size, not by the number of students.
    """
    deletions = names.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.length("name") + 1))
    )
    # Deleting any character in a run of repeated characters gives the same variant, so only delete the last one.
    deletions = deletions.filter(
        F.expr(
            "cut > length(name) OR substring(name, cut, 1) <> substring(name, cut + 1, 1)"
        )
    )
    variants = deletions.select(
        F.xxhash64("branch_code", F.overlay("name", F.lit(""), "cut", 1)), "id"
    )
    left, right = (variants.toDF("variant", f"{side}_id") for side in _SIDES)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast far too much data.
    return (
        left.join(right.hint("merge"), "variant")
        .filter(F.col("one_id") < F.col("other_id"))
        .drop("variant")
    )


def student_identity_clusters(
    detail: DataFrame,
    attendance: DataFrame,
    debts: DataFrame,
    max_students_per_id: int = 10,
) -> DataFrame:
    """Assign every student to a person across all branches, identified by the lowest student key in the cluster.

    Students are linked by a shared document number or email address, and each connected component is one person. An
    identifier shared by more than `max_students_per_id` students is ignored as a placeholder entered by staff.
    """
    student_records = materialize(
        distinct_rows(
            drop_null_keys(union_by_name(detail, attendance, debts), STUDENT_KEYS),
            [*STUDENT_KEYS, "documento", "email"],
        )
    ).withColumn("node", F.struct(*STUDENT_KEYS))
    identifier = F.explode(
        F.array(normalize_document_number("documento"), normalize_email("email"))
    ).alias("identifier")
    identifiers = drop_null_keys(
        student_records.select("node", identifier), ["identifier"]
    ).distinct()
    identifier_stats = aggregate_by(
        identifiers,
        ["identifier"],
        {"holders": F.count("*"), "first_holder": F.min("node")},
    )
    edges = lookup_join(
        identifiers,
        identifier_stats.filter(F.col("holders").between(2, max_students_per_id)),
        ["identifier"],
        "inner",
    )

    components = connected_components(edges, "node", "first_holder")
    non_root_counts = aggregate_by(components, ["root"], {"others": F.count("*")})
    students = lookup_join(
        distinct_rows(student_records, ["node"]), components, ["node"]
    )
    return lookup_join(
        students.withColumn("root", F.coalesce("root", "node")),
        non_root_counts,
        ["root"],
    ).select(
        "node.*",
        F.col("root.branch_code").alias("person_branch"),
        F.col("root.codigo_aluno").alias("person_code"),
        (zero_if_null("others") + 1).alias("person_size"),
    )


def duplicate_student_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: students in the same branch whose names are within edit distance 1."""
    return duplicate_student_candidates(read_table(spark, data_dir, "enrollments"))


def student_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student codes by person across all branches."""
    return student_identity_clusters(
        *read_tables(spark, data_dir, "payment_detail", "attendance", "debts")
    )
