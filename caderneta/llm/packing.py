"""Pack tokenized documents into fixed-length sequences with little padding and no unnecessary splits.

Documents are split only into full windows and a remainder. A histogram of the piece lengths determines the packing
patterns (see `packing_plan`). Each piece is then ranked within its length class, and that rank alone determines its
sequence. Token ids are written once and are not read during these steps.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta.llm.arrays import count_at_most
from caderneta.llm.batches import map_column, configure_workers, concat_ranges
from caderneta.llm.corpus import materialize_columnar, text_or_empty
from caderneta.llm.packing_plan import Pattern, plan_patterns
from caderneta.llm.tokenizing import TOKEN_IDS_TYPE, Vocabulary, ids_checksum
from caderneta.session import materialize

CONTEXT_LENGTH = 2048
LENGTH_CLASSES = 512
MAX_PACKING_DEPTH = 3

# Salt each length class when ranking to avoid skew, since most pieces may be full windows.
_NUM_SALTS = 256
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = CONTEXT_LENGTH,
    length_classes: int = LENGTH_CLASSES,
    max_depth: int = MAX_PACKING_DEPTH,
) -> DataFrame:
    """Return each piece's `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    `start` is the piece's token offset in its document, and `offset` its token offset in its sequence. `ids` holds the
    token ids as bytes of `vocabulary.id_type`. Every token of every row belongs to exactly one piece: duplicate rows
    are packed separately, a null `doc_id` stays null, and a null or empty text yields only the end token. Other columns
    are ignored, and empty input gives an empty result. For planning only, lengths are rounded up into `length_classes`
    classes. Within a class, placement depends on input order.
    """
    pieces = _materialize_pieces(docs, vocabulary, window)
    placements = place_pieces(
        pieces.select("piece_id", "length"), window, length_classes, max_depth
    )
    packed = pieces.join(placements, "piece_id")
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def place_pieces(
    pieces: DataFrame, window: int, length_classes: int, max_depth: int
) -> DataFrame:
    """Assign a dense, zero-based `sequence_id` and an `offset` to each unique `piece_id`. Lengths must fit `window`."""
    num_classes = min(length_classes, window)
    salted = pieces.withColumns(
        {
            "length_class": F.ceil(F.col("length") * num_classes / window).cast("int"),
            "salt": F.pmod(F.xxhash64("piece_id"), F.lit(_NUM_SALTS)),
        }
    )
    salt_counts = materialize(salted.groupBy("length_class", "salt").count())
    histogram = np.zeros(num_classes + 1, np.int64)
    for length_class, count in (
        salt_counts.groupBy("length_class").sum("count").collect()
    ):
        histogram[length_class] = count
    slots = _build_slot_table(pieces.sparkSession, plan_patterns(histogram, max_depth))

    rank_offset = F.sum("count").over(
        Window.partitionBy("length_class").orderBy("salt")
    ) - F.col("count")
    salt_offsets = salt_counts.select(
        "length_class", "salt", rank_offset.alias("before")
    )
    row_num = F.row_number().over(
        Window.partitionBy("length_class", "salt").orderBy("piece_id")
    )
    with_offsets = salted.join(salt_offsets, ["length_class", "salt"])
    ranked = with_offsets.select(
        "piece_id",
        "length",
        "length_class",
        (F.col("before") + row_num - 1).alias("rank"),
    )

    run = F.get("runs", count_at_most(F.col("first_ranks"), F.col("rank")) - 1)
    # Safe to broadcast: the slot table's size is bounded by the number of length classes, not the number of pieces.
    with_slots = ranked.join(F.broadcast(slots), "length_class").select(
        *ranked.columns, F.inline(F.array(run))
    )
    assigned = with_slots.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("piece_id")
    )
    return assigned.select(
        "piece_id", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )


def assemble_sequences(
    packed: DataFrame,
    vocabulary: Vocabulary,
    window: int = CONTEXT_LENGTH,
    pad_id: int = 0,
) -> DataFrame:
    """Group `pack_documents` output into one row per sequence: `ids` padded to `window`, `doc_ids` and `lengths`."""
    id_type = vocabulary.id_type

    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        unpadded = (
            np.frombuffer(b"".join(pieces.as_py()), id_type).astype(np.int32)
            for pieces in sequences
        )
        return pa.array(
            [
                np.pad(ids, (0, window - len(ids)), constant_values=pad_id)
                for ids in unpadded
            ],
            TOKEN_IDS_TYPE,
        )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    pieces = F.col("pieces")
    ids = map_column(concat_and_pad, pieces["ids"], "array<int>")
    metadata_cols = pieces["doc_id"].alias("doc_ids"), pieces["length"].alias("lengths")
    return sequences.select("sequence_id", ids.alias("ids"), *metadata_cols)


def _materialize_pieces(
    docs: DataFrame, vocabulary: Vocabulary, window: int
) -> DataFrame:
    """Split documents into pieces keyed by `piece_id`. Columnar storage lets lengths be read without token ids."""
    configure_workers()
    split_fn = partial(
        _split_into_pieces,
        vocabulary=vocabulary,
        window=window,
        id_type=vocabulary.id_type,
    )
    pieces = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        split_fn, _PIECE_SCHEMA
    )
    return materialize_columnar(
        pieces.withColumn("piece_id", F.monotonically_increasing_id())
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    window: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch, encoded in vocabulary.encode(batches):
        offsets, ids = encoded.offsets.to_numpy().astype(
            np.int64
        ), encoded.values.to_numpy().astype(id_type)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // window)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = concat_ranges(np.zeros_like(doc_lengths), piece_counts) * window
        boundaries = np.append(offsets[doc_indices] + starts, offsets[-1])
        pieces = [ids[begin:end] for begin, end in pairwise(boundaries)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(boundaries),
                "ids_crc32": pa.array(map(ids_checksum, pieces), pa.int64()),
                "doc_tokens": doc_lengths[doc_indices],
                "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
            }
        )


def _build_slot_table(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table, keyed by length class, mapping each pattern's run of consecutive ranks to its sequences."""
    runs = defaultdict(list)
    next_rank = Counter()
    next_sequence = 0
    for pattern, repeats in plan.items():
        for length_class, per_sequence in Counter(pattern).items():
            runs[length_class].append(
                (next_rank[length_class], next_sequence, per_sequence)
            )
            next_rank[length_class] += per_sequence * repeats
        next_sequence += repeats
    rows = [
        (length_class, [run[0] for run in class_runs], class_runs)
        for length_class, class_runs in runs.items()
    ]
    run_type = "struct<first_rank:long,first_sequence:long,per_sequence:int>"
    return spark.createDataFrame(
        rows, f"length_class int, first_ranks array<long>, runs array<{run_type}>"
    )
