import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import split

from platewatch.llm import queries
from platewatch.llm.quality_rules import drop_low_quality
from platewatch.llm.robust_covariance import chi_square_quantile
from platewatch.llm.text_statistics import window_hashes
from platewatch.session import BROADCAST_ROWS, SEGMENT_ROWS
from tests.llm.corpus import (
    Doc,
    assert_rows,
    write_data_dir,
    documents,
    load_documents,
    load_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import configured, values


def base_counts(doc):
    text = doc.text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        doc.doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def reference_mcd_covariance(points, support_size):
    """Return the covariance of the `support_size` most central points, using per-point C-steps."""
    support = points
    for _ in range(100):
        centered = points - support.mean(axis=0)
        distances = (centered @ np.linalg.inv(np.cov(support.T)) * centered).sum(axis=1)
        support = points[np.argsort(distances)[:support_size]]
    return np.cov(support.T, bias=True)


def test_counts_match_python_reference_and_predictions_match_labels(
    spark, tmp_path, data_dir
):
    nine_words = "a b c d e f g h i "
    boundary_docs = [
        Doc(7001, generate_text(19, 1)),
        Doc(7002, generate_text(20, 1)),
        Doc(7003, nine_words + generate_text(42, 2) + " " + nine_words),
        Doc(7004, nine_words + generate_text(41, 2) + " " + nine_words),
        Doc(7005, "x\n\n \nx\nx \n \nx\r\nx"),
        Doc(7006, "la " * 9),
        Doc(7007, "la " * 8),
    ]
    docs = [*load_documents(data_dir), *make_edge_case_documents(), *boundary_docs]
    result = queries.quality_rules(spark, write_data_dir(tmp_path, docs))
    assert_rows(result.drop("kept", "distance"), map(base_counts, docs))

    assert result.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    predictions = dict(
        result.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = load_rows(data_dir, "labels", "doc_id", "quality")
    agreement = [
        predictions[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert len(agreement) > 300 and np.mean(agreement) > 0.99


def test_outlier_detection_is_per_source_and_robust_to_duplicates(spark):
    def make_tabular_text(seed):
        return generate_text(100, seed).replace(" ", " | ")

    rows = [
        *(Doc(n, generate_text(100 + n, n), source="news") for n in range(60)),
        *(Doc(100 + n, make_tabular_text(n), source="tables") for n in range(60)),
        *(Doc(200 + n, make_tabular_text("copied"), source="news") for n in range(100)),
        Doc(300, generate_text(100, "shouting").upper(), source="news"),
        Doc(301, generate_text(100, "plain"), source="tables"),
        Doc(302, generate_text(100, "alone"), None, None),
        Doc(303, None),
    ]
    docs_df = documents(spark, rows)
    with configured(spark, {BROADCAST_ROWS: 0, SEGMENT_ROWS: 20}):
        filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "kept", by="doc_id") == [
        (n, "extra") for n in [*range(60), *range(100, 160), 302]
    ]


@pytest.mark.parametrize(
    ("chance", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 6, 22.458)],
)
def test_chi_square_quantiles_match_reference_values(chance, degrees, tabled):
    assert chi_square_quantile(chance, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("width", [5, 8])
def test_window_hashes_match_iff_ngrams_match(spark, width):
    rng = np.random.default_rng(3)
    word_lists = [
        rng.choice(["a", "é"], size).tolist() for size in (1, 4, 7, 8, 9, 400)
    ]
    docs_df = documents(
        spark, [Doc(n, " ".join(words)) for n, words in enumerate(word_lists)]
    )
    hashed_df = docs_df.withColumn("hashes", window_hashes(split("text", " "), width))
    for words, hashes in zip(word_lists, values(hashed_df, "hashes", by="doc_id")):
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )
