import re
from collections import defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pytest

from platewatch.llm import decontamination, queries
from platewatch.llm.decontamination import (
    BLOCK_WINDOWS,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    Doc,
    make_arrow_table,
    assert_rows,
    write_data_dir,
    documents,
    load_documents,
    load_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import configured, values

QUESTION = " ".join(f"q{n}" for n in range(20))
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Zulu"),
    (4, "yankee, XRAY"),
    (5, "one two three four five"),
    (6, "... !"),
    (7, None),
    (None, "été whiskey victor"),
    (8, "echo " * 30),
]
CONTAMINATED_DOCS = [
    Doc(
        7001,
        f"{generate_text(50, 1)} {QUESTION.upper().replace(' ', ', ')} {generate_text(50, 2)}",
    ),
    Doc(7002, " ".join(QUESTION.split()[3:15])),
    Doc(7003, " ".join(QUESTION.split()[3:16]) + " zz" * 247),
    Doc(7004, " ".join(QUESTION.split()[3:16]) + " zz" * 248),
    Doc(7005, "ZULU yankee_xray zulus one two three four"),
    Doc(7006, "three four five one two three four five yankee"),
    Doc(7007, "ÉTÉ whiskey victor été Whiskey victor"),
    Doc(7008, "echo " * 500),
]


def make_benchmark_table(items):
    return make_arrow_table(items, item_id="int64", text="string")


def brute_force_contamination(docs, items):
    def tokenize(text):
        lowered = (text or "").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_window[words[start : start + 13]].add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    for doc in docs:
        words = tokenize(doc.text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_window.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc.doc_id, len(words), len(hit_positions), len(
            matched_ids
        ), digest, contaminated


@pytest.mark.parametrize("block_windows", [1_000_000, 400])
def test_contamination_matches_brute_force(spark, tmp_path, data_dir, block_windows):
    docs = [*load_documents(data_dir), *make_edge_case_documents(), *CONTAMINATED_DOCS]
    items = [*BENCHMARK_ITEMS, *load_rows(data_dir, "benchmark", "item_id", "text")]
    input_dir = write_data_dir(tmp_path, docs, benchmark=make_benchmark_table(items))
    with configured(spark, {BLOCK_WINDOWS: block_windows}):
        assert_rows(
            queries.decontamination(spark, input_dir),
            brute_force_contamination(docs, items),
        )


def test_window_lookup_uses_rarest_shingle_in_corpus(spark):
    docs = documents(spark, [Doc(1, "a b c d e"), Doc(2, "a b c x c d e")])
    benchmark = spark.createDataFrame(make_benchmark_table([(1, "a b c d e")]))
    windows = decontamination._benchmark_windows(benchmark, 13)
    prefixes = decontamination._with_rarest_shingle(
        decontamination._document_shingles(docs, [3]), windows
    )
    assert values(prefixes, "offset", by="item_id") == [1]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = documents(
        spark,
        [*CONTAMINATED_DOCS, Doc(7009, None), Doc(None, "zulu"), Doc(None, "clean")],
    )
    clean_df = drop_contaminated(
        docs, spark.createDataFrame(make_benchmark_table(BENCHMARK_ITEMS))
    )
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "doc_key", by="doc_id") == [
        (doc_id, "extra") for doc_id in (None, 7002, 7004, 7009)
    ]


def test_empty_benchmark_produces_no_matches(spark):
    empty_benchmark = spark.createDataFrame(make_benchmark_table([]))
    report = find_contamination(
        documents(spark, CONTAMINATED_DOCS[1:2]), empty_benchmark
    )
    assert [tuple(row) for row in report.collect()] == [(7002, 12, 0, [], [], False)]
