"""Round-trip tests checking that encoding, token files and packing exactly reproduce the tokenizer's output."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caderneta.llm import tokenizing
from caderneta.llm.packing import assemble_sequences, pack_documents
from caderneta.llm.packing_plan import (
    enumerate_exact_patterns,
    plan_patterns,
    solve_repeat_counts,
)
from caderneta.llm.token_files import (
    FileLayout,
    ids_checksum_column,
    read_token_files,
    write_token_files,
)
from caderneta.llm.tokenizing import Vocabulary, word_vocabulary
from tests.llm.support import corpus, generate_text
from tests.support import changed_settings, physical_plan, sorted_rows

ROWS = [
    *(
        (doc_id * 7 - 100, generate_text(doc_id, doc_id * 37 % 150 + 1))
        for doc_id in range(400)
    ),
    *[
        (5000, None),
        (5001, ""),
        (5002, " \n"),
        (5003, "It's <|endoftext|>Á ́Σ 😀 12"),
        (2**62, generate_text(0, 30_000)),
    ],
    *[(None, "no id"), (5004, "twice"), (5004, "twice")],
]
SPACES = [" ", "\n", "\x0b", "\x1c", "\xa0"]
EDGE_CASE_FRAGMENTS = [
    "'s",
    "\u0301",
    "J\u030c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "İ",
    "ß",
    "Été",
    ".",
    "!?",
]
FRAGMENT_STRATEGY = st.sampled_from(SPACES + EDGE_CASE_FRAGMENTS) | st.text(max_size=4)

vocabulary = cache(word_vocabulary)


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def plain_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def encode_texts(vocab: Vocabulary, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [
        ids for _, id_lists in vocab.encode([batch]) for ids in id_lists.to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(vocabulary(), texts) == list(map(plain_ids, texts))


def test_token_ids_unchanged_by_small_chunks_full_cache_or_full_text_encoding(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 2_000)
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 100)
    texts = [text or "" for _, text in ROWS]
    assert encode_texts(vocabulary(), texts) == list(map(plain_ids, texts))
    assert encode_texts(replace(vocabulary(), by_word=False), texts) == list(
        map(plain_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text_and_rejects_by_word():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " Two  spaces\n😀"
    (ids,) = encode_texts(Vocabulary.from_file(path, end_id=50256), [text])
    assert (tokenizer(path.name).decode(ids[:-1]), ids[-1]) == (text, 50256)
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.from_file(path, 50256, by_word=True)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_order_with_configured_layout(
    spark, root, encoding, stored_as
):
    layout = FileLayout(encoding, row_group_bytes=8_000, page_documents=10)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(corpus(spark, ROWS[::-1]), root, vocabulary(), layout)

    ordered_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    id_lists = [plain_ids(text) for _, text in ordered_rows]
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], start, len(ids), ids, checksum(ids))
        for row, start, ids in zip(ordered_rows, offsets, id_lists)
    ]
    assert (
        sorted_rows(
            read_token_files(spark, root).withColumn(
                "checksum", ids_checksum_column(F.col("ids"))
            )
        )
        == expected
    )

    files = [
        pq.ParquetFile(path) for path in sorted(Path(root, "tokens").glob("*.parquet"))
    ]
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert [ids for file in files for ids in file.read()["ids"].to_pylist()] == id_lists
    assert len(row_groups) > len(files) > 1
    assert any(stored_as in group.column(4).encodings for group in row_groups)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )


def test_metadata_read_prunes_ids_column_and_empty_output_is_not_overwritten(
    spark, root
):
    write_token_files(corpus(spark, []), root, vocabulary())
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert read_token_files(spark, root).collect() == []
        write_token_files(corpus(spark, ROWS[:3]), f"{root}-2", vocabulary())
        plan = physical_plan(
            read_token_files(spark, f"{root}-2").filter("doc_id = 5").select("start")
        )
    assert "EqualTo(doc_id,5)" in plan and "ids" not in plan.partition("ReadSchema")[2]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(corpus(spark, ROWS), root, vocabulary())


def test_enumerates_each_exact_pattern_once_up_to_max_depth():
    candidates = (
        pattern[::-1]
        for depth in (1, 2, 3)
        for pattern in combinations_with_replacement(range(1, 25), depth)
    )
    assert sorted(enumerate_exact_patterns(24, 3, 24)) == sorted(
        pattern for pattern in candidates if sum(pattern) == 24
    )


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_least_squares_optimality_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 10**seed + 2, 32))
    lengths = np.array(
        [
            pattern + (0,) * (3 - len(pattern))
            for pattern in enumerate_exact_patterns(32, 3, 32)
        ]
    )
    weights = np.arange(33) / 32
    matrix = (
        np.stack([np.bincount(row, minlength=33) for row in lengths], axis=1)
        * weights[:, None]
    )
    repeats = solve_repeat_counts(lengths, histogram, weights)
    gradient = matrix.T @ (matrix @ repeats - weights * histogram)
    tolerance = 1e-6 * histogram.max()
    assert (
        repeats.min() >= 0
        and gradient.min() > -tolerance
        and np.abs(gradient[repeats > 0]).max() < tolerance
    )


def test_least_squares_finds_perfect_packing_missed_by_longest_first():
    histogram = np.bincount([5, 4, 3, 3, 3, 2], minlength=11) * 10**9
    assert (
        plan_patterns(histogram, 3).total()
        == 2 * 10**9
        < plan_patterns(histogram, 1).total()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**12), min_size=1, max_size=24))
def test_packing_plan_assigns_every_item_exactly_once(counts):
    plan = plan_patterns(np.array([0, *counts]), 3)
    packed_counts = Counter()
    for pattern, repeats in plan.items():
        assert sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            packed_counts[length] += repeats
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts


@pytest.mark.parametrize(("window", "length_classes"), [(2048, 512), (250, 100)])
def test_packed_sequences_round_trip_all_documents_with_little_padding(
    spark, window, length_classes
):
    packed = pack_documents(corpus(spark, ROWS), vocabulary(), window, length_classes)
    sequences = {
        row[0]: row
        for row in sorted_rows(
            assemble_sequences(packed, vocabulary(), window, pad_id=7)
        )
    }
    tokens_by_doc = {doc_id: plain_ids(text) for doc_id, text in ROWS}
    token_coverage = Counter()
    used_tokens = defaultdict(int)
    for chunk in packed.orderBy("offset").collect():
        ids = tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert (chunk.offset, chunk.doc_tokens) == (
            used_tokens[chunk.sequence_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert (
            sequences[chunk.sequence_id][1][chunk.offset : chunk.offset + chunk.length]
            == ids
        )
        assert chunk.ids_crc32 == checksum(ids) and chunk.start % window == 0
        used_tokens[chunk.sequence_id] += chunk.length
        token_coverage.update(
            (chunk.doc_id, pos)
            for pos in range(chunk.start, chunk.start + chunk.length)
        )

    assert token_coverage == Counter(
        (doc_id, pos) for doc_id, _ in ROWS for pos in range(len(tokens_by_doc[doc_id]))
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        ids[sum(lengths) :] == [7] * (window - used_tokens[seq_id])
        for seq_id, ids, _, lengths in sequences.values()
    )
    assert len(sequences) <= 1.03 * token_coverage.total() / window + 1


def test_empty_corpus_has_no_packed_sequences(spark):
    assert pack_documents(corpus(spark, []), vocabulary()).collect() == []
