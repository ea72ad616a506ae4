"""Near-duplicate removal using SimHash (Charikar, 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d differ in at most d of their 8 bytes. The index maps each (position, byte) to
a posting list of fingerprints. These lists are used to count the matching bytes of each pair. Pairs with at least
8 - d matches become candidates, and their Hamming distance is then verified.

A global index would have only 2,048 posting lists, each growing with the corpus, so the index is built per shard. A
shard holds fingerprints that match on a few bytes, chosen so that every near-duplicate pair shares a shard. Oversized
shards are split recursively. Identical fingerprints are deduplicated first, and each task emits only enough edges to
keep its components connected, so no step materializes all pairs in a group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.batches import (
    chunk_by_cost,
    map_column,
    configure_workers,
    concat_ranges,
)
from caderneta.llm.corpus import row_struct, text_or_empty
from caderneta.operators.components import connected_components
from caderneta.operators.joins import lookup_join, salted_lookup_join
from caderneta.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_ROWS = 2048

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_COUNTS_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a long) and `component_id`, the smallest id in its group.

    Groups are connected components of near-duplicate fingerprints. Texts are never truncated. Null or empty text has
    fingerprint 0, which is matched like any other, and a tied vote leaves its bit 0. Duplicate rows are all returned.
    A row with a null id still connects other rows, and its `component_id` is null only if every id in its group is
    null. Other columns are ignored, and empty input gives an empty result. `shard_rows` limits the work per task and
    does not affect the result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, shard_rows
    )
    components = representatives.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return salted_lookup_join(
        fingerprints.select("doc_id", "fingerprint"), components, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep one full row per group from `find_near_duplicate_groups`: the one with the smallest id, nulls last.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance, shard_rows
    )
    keys_to_keep = representatives.filter(F.col("leader") == F.col("first")).select(
        F.col("leader").alias("identity")
    )
    rows = docs.select(_document_key().alias("identity"), row_struct()).dropDuplicates(
        ["identity"]
    )
    return rows.join(keys_to_keep, "identity").select("row.*")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the full text's SimHash as a signed long; a bit is set if over half the shingle hashes have it set.

    Only A-Z are lowercased, and words are split only on ASCII whitespace. A text with too few words yields one
    short shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return edges (`one`, `other`) that connect distinct fingerprints as all pairs within `max_distance` would."""
    if not 0 <= max_distance <= 6 or shard_rows < 2**max_distance:
        raise ValueError(
            "The distance must be from 0 to 6 bits, and a shard must take 2 ** distance rows"
        )
    entries = _split_large_shards(
        _assign_shards(fingerprints, max_distance), max_distance, shard_rows
    )
    configure_workers()
    by_shard = entries.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(
        partial(_find_shard_edges, max_distance=max_distance), "one long, other long"
    )


def _document_key() -> Column:
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id,
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = map_column(simhash_batch, text_or_empty().cast("binary"), "long")
    rows = docs.select(
        "doc_id", _document_key().alias("identity"), fingerprint.alias("fingerprint")
    )
    return materialize(rows)


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return the smallest document key of each distinct `fingerprint` (`first`) and of its group (`leader`)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, shard_rows), "one", "other"
    )
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = joined.withColumn("root", F.coalesce("root", "fingerprint"))
    return lookup_join(
        with_root,
        with_root.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )


def _assign_shards(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to its shards; `agreed` is a bitmask of the byte positions in the shard key.

    By the pigeonhole principle, one half of the fingerprint holds at least half of a near-duplicate pair's
    matching bytes.
    """
    key_width = (8 - max_distance + 1) // 2

    def build_entry(positions: tuple[int, ...]) -> Column:
        key_mask = F.lit(sum(1 << position for position in positions))
        key_bytes = [
            F.shiftright("fingerprint", 8 * position).bitwiseAND(255)
            for position in positions
        ]
        return F.struct(
            F.xxhash64(key_mask, *key_bytes).alias("shard"), key_mask.alias("agreed")
        )

    key_positions = [
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, key_width)
    ]
    return fingerprints.select(
        "fingerprint", F.inline(F.array(*map(build_entry, key_positions)))
    )


def _split_large_shards(
    entries: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Recursively split oversized shards on d + 1 bands of their varying bits; near duplicates share at least one."""
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    shards = entries.groupBy("shard").agg(
        F.count("*").alias("rows"), varying_bits.alias("varying")
    )
    oversized = materialize(
        shards.filter(F.col("rows") > shard_rows).select(
            "shard", _band_masks(max_distance + 1)
        )
    )
    if oversized.count() == 0:
        return entries

    banded = lookup_join(entries, oversized, ["shard"], "inner").select(
        "*", F.explode("hands").alias("hand")
    )
    subshard_key = F.xxhash64(
        "shard", "hand", F.col("fingerprint").bitwiseAND(F.col("hand"))
    )
    split_entries = materialize(
        banded.select("fingerprint", subshard_key.alias("shard"), "agreed")
    )
    unsplit_entries = lookup_join(entries, oversized, ["shard"], "anti")
    return unsplit_entries.unionByName(
        _split_large_shards(split_entries, max_distance, shard_rows)
    )


def _band_masks(num_bands: int) -> Column:
    all_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), position) for position in range(64))
    )
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(varying_bits, lambda _, i: i % num_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_bands))).alias("hands")


def _find_shard_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_shard(batches):
        shards, key_masks, fingerprints = (
            table[name].to_numpy() for name in ("shard", "agreed", "fingerprint")
        )
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _find_candidate_pairs(
            shards, key_masks, fingerprints, 8 - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_sets(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"one": nodes[non_roots], "other": nodes[roots[non_roots]]}
        )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by shard so that no shard spans two output tables."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        shards = table["shard"].to_numpy()
        last_shard_start = int(np.searchsorted(shards, shards[-1]))
        pending = table.slice(last_shard_start).to_batches()
        yield table.slice(0, last_shard_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _find_candidate_pairs(
    shards: np.ndarray,
    key_masks: np.ndarray,
    fingerprints: np.ndarray,
    min_matches: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs within a shard that match in at least `min_matches` byte positions."""
    num_rows = len(fingerprints)
    positions = np.arange(8)
    keys = (
        np.searchsorted(shards, shards)[:, None] << 11
        | positions << 8
        | fingerprints[:, None] >> 8 * positions & 255
    )
    order = np.argsort(keys, axis=None, kind="stable")
    postings = order // 8
    offsets = np.argsort(order).reshape(num_rows, 8)
    scan_lengths = (
        np.searchsorted(keys.ravel()[order], keys, side="right") - offsets - 1
    )
    # Bytes in the shard key match for every pair in the shard, so their posting lists can be skipped.
    scan_lengths[key_masks[:, None] >> positions & 1 == 1] = 0
    costs = scan_lengths.sum(axis=1)
    for rows in chunk_by_cost(costs, _COUNTS_PER_BATCH):
        matched_rows = postings[
            concat_ranges(offsets[rows].ravel() + 1, scan_lengths[rows].ravel())
        ]
        probe_rows = np.repeat(np.arange(rows.start, rows.stop), costs[rows])
        pairs, match_counts = np.unique(
            probe_rows * num_rows + matched_rows, return_counts=True
        )
        left, right = np.divmod(pairs, num_rows)
        is_candidate = match_counts + np.bitwise_count(key_masks[left]) >= min_matches
        yield left[is_candidate], right[is_candidate]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges. On entry and return, `roots` maps each node to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
