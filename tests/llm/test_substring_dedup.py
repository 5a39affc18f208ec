import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from platewatch.llm import queries, substring_dedup
from platewatch.llm.substring_dedup import CHUNK_BYTES, remove_duplicate_substrings
from tests.llm.corpus import (
    Doc,
    assert_rows,
    write_data_dir,
    documents,
    load_documents,
    make_edge_case_documents,
    words,
)
from tests.support import configured, get_physical_plan, values


def brute_force_substring_dedup(docs, width):
    """Yield (doc_id, word count, removed word count, remaining text) by counting all n-grams."""
    word_lists = [re.findall(r"[^\x20\x09-\x0D]+", doc.text or "") for doc in docs]
    ngrams = [
        [" ".join(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in word_lists
    ]
    ngram_counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for doc, doc_words, doc_ngrams in zip(docs, word_lists, ngrams):
        starts = (i for i, ngram in enumerate(doc_ngrams) if ngram_counts[ngram] > 1)
        removed_positions = {start + n for start in starts for n in range(width)}
        kept_text = " ".join(
            word for i, word in enumerate(doc_words) if i not in removed_positions
        )
        yield doc.doc_id, len(doc_words), len(removed_positions), kept_text


def test_substring_dedup_matches_brute_force(spark, tmp_path, data_dir):
    overlapping_docs = [
        Doc(5000 + 100 * length + 2 * shift + side, " ".join(doc_words))
        for length in (34, 35, 36, 52)
        for shift in range(19)
        for side, prefix_length in enumerate((shift, 7))
        for doc_words in [
            [f"lead{side}"] * prefix_length
            + words(length, (length, shift))
            + [f"end{side}"]
        ]
    ]
    docs = [
        *load_documents(data_dir),
        *make_edge_case_documents(),
        *overlapping_docs,
        Doc(1, "la " * 36),
    ]
    with configured(spark, {CHUNK_BYTES: 150_000}):
        result = queries.substring_dedup(spark, write_data_dir(tmp_path, docs))
    expected = [
        (*row, sha256(kept_text.encode()).hexdigest())
        for *row, kept_text in brute_force_substring_dedup(docs, 35)
    ]
    assert_rows(result, expected)
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize("width", [1, 6, 7])
def test_matches_brute_force_on_three_word_vocabulary(spark, width):
    rng = random.Random(width)
    docs = [
        Doc(n, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(40)
    ]
    result = remove_duplicate_substrings(documents(spark, docs), width)
    assert_rows(result.drop("repeats"), brute_force_substring_dedup(docs, width))


def test_duplicate_spans_are_maximal_within_document_boundaries(spark):
    texts = ["x a b c d y a b c", "a b c d", *["b c d"] * 500]
    result = remove_duplicate_substrings(
        documents(spark, [Doc(n, text) for n, text in enumerate(texts)]), 3
    )
    assert values(result, "repeats", "kept_text", by="doc_id") == [
        ([(1, 5), (6, 9)], "x y"),
        ([(0, 4)], ""),
        *[([(0, 3)], "")] * 500,
    ]


def test_heavily_duplicated_rows_are_searched_once(spark, monkeypatch):
    passage = " ".join(words(12, "heap"))
    frequent_docs = [Doc(1, passage), Doc(None, "too short"), Doc(None, None)]
    rare_docs = [
        Doc(1, f"before {passage} after"),
        *[Doc(2, " ".join(words(9, "twice")))] * 2,
    ]
    original_search = substring_dedup._search
    searched_row_counts = []

    def search_spy(texts_df, *args):
        searched_row_counts.append(texts_df.count())
        return original_search(texts_df, *args)

    monkeypatch.setattr(substring_dedup, "_search", search_spy)
    docs = frequent_docs * 200 + rare_docs
    with configured(spark, {CHUNK_BYTES: 8000}):
        result = remove_duplicate_substrings(documents(spark, docs), 5)
    assert_rows(result.drop("repeats"), brute_force_substring_dedup(docs, 5))
    assert searched_row_counts == [len(frequent_docs) + len(rare_docs)]


def test_routing_keys_disambiguate_hash_collisions(spark):
    def make_requests(chunk, hashes, routes):
        hashes = np.array(hashes, np.uint64)
        routes = np.array(routes, np.uint64)
        chunk_table = pa.table({"chunk": pa.array([chunk], pa.int32())})
        return substring_dedup._bucket_hashes(chunk_table, hashes, 8, 4, routes=routes)

    substring_dedup.configure_session(spark)
    requests = pa.concat_tables(
        [make_requests(0, [7, 9], [0, 2**62]), make_requests(1, [7, 9], [2**63, 2**62])]
    )
    duplicates_df = substring_dedup._find_duplicate_hashes(
        spark.createDataFrame(requests), 8, 2
    )
    assert_rows(duplicates_df, [(chunk, (9).to_bytes(8, "little")) for chunk in (0, 1)])
