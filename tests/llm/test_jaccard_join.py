import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from platewatch.llm import jaccard_join, queries
from platewatch.llm.components import connected_components
from platewatch.llm.crowds import TILE_MEMBERS, link_dense_blocks
from platewatch.llm.jaccard_join import (
    MAX_PAIRWISE_DOC_FREQ,
    drop_near_duplicates,
    near_duplicate_groups,
)
from platewatch.session import BROADCAST_ROWS, SEGMENT_ROWS
from platewatch.sources.tables import create_small_table
from tests.llm.corpus import (
    Doc,
    assert_rows,
    write_data_dir,
    documents,
    load_documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import configured


def brute_force_components(docs, shingle_size, threshold_pct):
    """Compare all pairs and yield (doc ID, shingle count, component ID, component size) tuples."""

    def get_shingles(text):
        lowered = (text or "").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        return {" ".join(tokens[start : start + shingle_size]) for start in starts}

    shingle_sets = [get_shingles(doc.text) for doc in docs]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and labels[i] != labels[j]
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    component_sizes = Counter(labels)
    for doc, shingles, label in zip(docs, shingle_sets, labels):
        ids = (
            other.doc_id
            for other, other_label in zip(docs, labels)
            if other_label == label
        )
        component_id = min((n for n in ids if n is not None), default=None)
        yield doc.doc_id, len(shingles), component_id, component_sizes[label]


def make_near_duplicate_clusters():
    """Generate chain and star clusters of edits on both sides of the threshold, omitting originals."""
    rng = random.Random(4)
    texts = []
    for cluster, (size, num_docs) in enumerate(
        [(8, 12), (30, 25), (60, 6), (120, 70), (400, 40)]
    ):
        versions = [words(size, cluster)]
        for _ in range(num_docs):
            edited = list(rng.choice(versions) if cluster % 2 == 0 else versions[0])
            for _ in range(rng.randint(0, 2 + size // 60)):
                pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
                edited[pos : pos + rng.randint(0, 2)] = rng.choices(
                    "uvw", k=rng.randint(0, 2)
                )
            versions.append(edited)
        texts += versions[1:]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(120)]
    rng.shuffle(texts)
    return [Doc(5000 + n, " ".join(text)) for n, text in enumerate(texts)]


def test_components_match_brute_force(spark, tmp_path, data_dir):
    tokens = [f"n{n}" for n in range(12)]
    threshold_docs = [
        Doc(7001, " ".join(tokens)),
        Doc(7002, "\t".join(tokens[:11]).upper()),
    ]
    short_docs = [
        Doc(7003, "ONE "),
        Doc(7004, "one one"),
        Doc(7005, "É"),
        Doc(7006, "é"),
    ]
    docs = [
        *load_documents(data_dir),
        *make_edge_case_documents(),
        *make_near_duplicate_clusters(),
        *threshold_docs,
        *short_docs,
    ]
    assert_rows(
        queries.jaccard_join(spark, write_data_dir(tmp_path, docs)),
        brute_force_components(docs, 3, 90),
    )


@pytest.mark.parametrize(
    "settings",
    [
        {MAX_PAIRWISE_DOC_FREQ: 10_000},
        {
            MAX_PAIRWISE_DOC_FREQ: 3,
            TILE_MEMBERS: 8,
            BROADCAST_ROWS: 0,
            SEGMENT_ROWS: 16,
        },
    ],
    ids=["only pairs", "crowds in many tiles, without broadcasts"],
)
def test_pairwise_and_dense_block_strategies_match_brute_force(with_siblings, settings):
    def find_groups(spark, settings):
        with configured(spark, settings):
            return near_duplicate_groups(
                documents(spark, make_near_duplicate_clusters())
            )

    assert_rows(
        with_siblings(find_groups),
        brute_force_components(make_near_duplicate_clusters(), 5, 80),
    )


def test_prefix_is_extended_only_when_it_reduces_verification_cost(spark):
    # At 90%, sets of 20 must share one of their first 3 shingles, or two of their first 4.
    prefixes = [
        [1, 10, 11, 12],
        [1, 20, 21, 22],
        *([6, 100 + n, 200 + n, 7] for n in range(2)),
        *([1000 + n, 2000 + n, 3000 + n, 7] for n in range(100)),
    ]
    rows = [(node, 20, prefix) for node, prefix in enumerate(prefixes)]
    nodes = create_small_table(spark, rows, "node long, size long, prefix array<long>")
    postings = jaccard_join._shared_postings(nodes, 90)
    required_matches = dict(postings.select("node", "matches").collect())
    assert (required_matches[0], required_matches[2]) == (
        2,
        1,
    ) and 4 not in required_matches
    candidates = jaccard_join._candidate_pairs(postings, 90)
    assert_rows(candidates, [(3, 2)])


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    first = generate_text(100, "first")
    second = generate_text(100, "second")
    expected = [
        Doc(1, first),
        Doc(None, second),
        Doc(5, None),
        Doc(5, None),
        Doc(1, "other text"),
    ]
    duplicates = [
        Doc(1, first),
        Doc(None, first),
        Doc(2, first + " more"),
        Doc(None, second),
    ]
    docs = documents(spark, duplicates + expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select(*Doc._fields), expected)


def test_dense_block_produces_one_edge_per_near_duplicate(spark):
    shingle_sets = [(n, [*range(50), 1000 + n]) for n in range(600)]
    members = create_small_table(
        spark, [(0, n, 51) for n, _ in shingle_sets], "hub long, node long, size long"
    )
    with configured(spark, {TILE_MEMBERS: 50}):
        shingles_df = create_small_table(
            spark, shingle_sets, "node long, shingles array<long>"
        )
        edges = link_dense_blocks(members, shingles_df, 90)
    assert_rows(edges.filter("node != root"), [(n, 0) for n in range(1, 600)])


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((300, n) for n in range(200, 230)), (400, 400)]
    roots = connected_components(
        create_small_table(spark, edges, "one long, other long")
    )
    star = [*range(201, 230), 300]
    assert_rows(roots, [*((n, 0) for n in range(1, 100)), *((n, 200) for n in star)])
