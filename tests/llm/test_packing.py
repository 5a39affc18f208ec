import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from platewatch.llm import queries
from platewatch.llm.bin_slack import closest_subset_sum, generate_bin_patterns
from platewatch.llm.packing import assemble_sequences, pack_documents
from platewatch.session import SEGMENT_ROWS
from tests.llm.corpus import (
    Doc,
    assert_rows,
    write_data_dir,
    documents,
    load_documents,
    make_edge_case_documents,
)
from tests.support import configured, values

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=5)


def validate_sequence_lengths(pieces):
    """Assert that pieces and sequence IDs are contiguous, and return each sequence's length."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert sorted(sequences) == list(range(len(sequences)))
    return [sum(length for _, length in sequences[n]) for n in range(len(sequences))]


@given(HISTOGRAMS, st.integers(0, 100))
def test_closest_subset_sum_matches_brute_force(histogram, capacity):
    subset = closest_subset_sum(histogram.items(), capacity)
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert subset <= Counter(histogram)


@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_bin_packing_uses_each_piece_once_with_bounded_pattern_count(histogram, scale):
    histogram = Counter({length: count * scale for length, count in histogram.items()})
    packed_counts = Counter()
    plan = list(generate_bin_patterns(histogram, 40))
    for pattern, num_bins in plan:
        assert sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 30


def test_minimum_bin_slack_finds_exact_fit_where_first_fit_decreasing_fails():
    plan = list(generate_bin_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert plan == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


def test_packs_each_token_once_with_bounded_padding(
    spark, tmp_path, tiny_dir, tokenizer
):
    docs = [*load_documents(tiny_dir), *make_edge_case_documents()]
    ids_by_doc, expected_counts = {}, Counter()
    for doc in docs:
        token_ids = np.array(
            [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ids_by_doc[doc.doc_id, len(token_ids)] = token_ids
        expected_counts[doc.doc_id, len(token_ids)] += 1

    pieces = queries.packing(spark, write_data_dir(tmp_path, docs)).collect()
    coverage = {
        key: np.zeros(len(token_ids), int) for key, token_ids in ids_by_doc.items()
    }
    for piece in pieces:
        key, span = (piece.doc_id, piece.doc_tokens), slice(
            piece.start, piece.start + piece.length
        )
        assert zlib.crc32(ids_by_doc[key][span]) == piece.ids_crc32
        coverage[key][span] += 1
    assert all((coverage[key] == count).all() for key, count in expected_counts.items())
    lengths = validate_sequence_lengths(pieces)
    assert max(lengths) == 4096 and len(lengths) <= sum(lengths) / 4096 + 2


def test_splits_poorly_packing_skewed_length_regardless_of_partitioning(
    spark, tokenizer_path
):
    docs_df = documents(spark, [Doc(n, "a " * 8) for n in range(400)])
    pieces = pack_documents(
        docs_df, tokenizer_path, end_id=70_000, capacity=16
    ).collect()
    assert validate_sequence_lengths(pieces) == [16] * 225
    with configured(spark, {SEGMENT_ROWS: 20}):
        repacked_df = pack_documents(
            docs_df.repartition(5), tokenizer_path, end_id=70_000, capacity=16
        )
    assert_rows(repacked_df, pieces)


def test_pads_sequences_unless_length_is_power_of_two(spark, tokenizer, tokenizer_path):
    (a_id,) = tokenizer.encode("a", add_special_tokens=False).ids
    docs_df = documents(spark, [Doc(n, "a " * n) for n in (9, 4, 3)])
    pieces_df = pack_documents(
        docs_df, tokenizer_path, end_id=2, capacity=8, max_slack=1
    )
    sequences = values(
        assemble_sequences(pieces_df, 0, 8), "piece_lengths", "ids", by="sequence_id"
    )
    assert [
        (lengths, np.frombuffer(ids, "<u4").tolist()) for lengths, ids in sequences
    ] == [
        ([8], [a_id] * 8),
        ([5, 2], [a_id, a_id, a_id, a_id, 2, a_id, 2, 0]),
        ([4], [a_id, a_id, a_id, 2]),
    ]
