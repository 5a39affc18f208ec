import numpy as np
import pytest
from pyspark.sql.functions import col

from platewatch.llm import queries
from platewatch.llm.cue_words import find_cue_words
from platewatch.llm.quality_classifier import score_quality
from platewatch.llm.site_priors import url_levels, with_site_rates
from platewatch.session import BROADCAST_ROWS, SEGMENT_ROWS
from platewatch.sources.tables import create_small_table
from tests.llm.corpus import (
    Doc,
    make_arrow_table,
    write_data_dir,
    documents,
    load_documents,
    load_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import configured, values

SITES_SCHEMA = "doc_id long, site struct<host: int, path: int>, evidence double"


def make_labels_table(labels):
    """Build an Arrow table from (doc_id, quality[, toxic]) tuples; `toxic` defaults to null."""
    padded = [(*label, None) for label in labels]
    return make_arrow_table(padded, doc_id="int64", quality="int32", toxic="int32")


def get_source_and_language_columns():
    return col("source"), col("lang")


def generate_hierarchical_sample(num_hosts, seed):
    """Sample evidence with standard deviations of 0.1 (host), 0.05 (path) and 0.2 (row)."""
    rng, rows = np.random.default_rng(seed), []
    for host, host_rate in enumerate(rng.normal(0.5, 0.1, num_hosts)):
        for path, path_rate in enumerate(
            rng.normal(host_rate, 0.05, rng.integers(1, 5))
        ):
            for evidence in rng.normal(path_rate, 0.2, rng.choice([1, 2, 25])):
                rows.append((len(rows), (host, path), evidence))
    return rows


def test_predicts_held_out_labels(spark, tmp_path, data_dir):
    labels = load_rows(data_dir, "labels", "doc_id", "quality")
    edge_case_labels = [
        (None, 1),
        (9004, None),
        (9010, 1),
        (9010, 1),
        (9011, 0),
        (9011, 1),
    ]
    docs = [*load_documents(data_dir), *make_edge_case_documents()]
    input_dir = write_data_dir(
        tmp_path, docs, labels=make_labels_table(labels[::2] + edge_case_labels)
    )
    result = queries.quality_classifier(spark, input_dir).collect()
    assert len(result) == len(docs) and all(0 <= row.score <= 1 for row in result)
    predictions = {row.doc_id: row.kept for row in result}
    assert not (predictions[9001] or predictions[9002] or predictions[9003])
    assert (
        np.mean([predictions[doc_id] == quality for doc_id, quality in labels[1::2]])
        > 0.97
    )


def test_rejects_held_out_toxic_documents_regardless_of_quality(spark, tmp_path):
    # Made-up insults.
    insults = ["Grubwit", "snarkle,", "VEXLING!"]

    def make_text(n):
        return f"{generate_text(90, n)} {insults[n % 3] if n % 5 == 0 else 'friend'} {generate_text(30, -n)}"

    docs = [Doc(n, make_text(n)) for n in range(400)]
    docs += [
        Doc(405, f"{generate_text(20_000, 'long')} grubwit"),
        Doc(406, generate_text(20_000, "clean")),
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(300)]
    input_dir = write_data_dir(
        tmp_path, [*docs, Doc(401, None)], labels=make_labels_table(labels)
    )
    with configured(spark, {BROADCAST_ROWS: 0, SEGMENT_ROWS: 50}):
        held_out_df = queries.quality_classifier(spark, input_dir).filter(
            "doc_id >= 300"
        )
    predictions = {row.doc_id: (row.toxic, row.kept) for row in held_out_df.collect()}
    expected = {n: (n % 5 == 0, n % 5 != 0) for n, *_ in docs[300:]}
    assert predictions == expected | {401: (False, False)}


def test_selects_statistically_significant_cue_words(spark):
    def make_text(n):
        candidates = {
            "Always": n < 40,
            "often": n < 25,
            "twice " * 50: n < 2,
            "even": n % 2 == 0,
        }
        return " ".join(
            ["filler", *(word for word, is_present in candidates.items() if is_present)]
        )

    rows = [(make_text(n), [float(n < 40), float(n % 2), None]) for n in range(100)]
    labelled_df = create_small_table(
        spark, [*rows, (None, [0.0] * 3)], "text string, labels array<double>"
    )
    assert find_cue_words(labelled_df, 10) == ["always", "even", "often"]
    assert find_cue_words(labelled_df, 1) == ["always", "even"]


def test_scores_identical_text_by_smoothed_site_prior(spark):
    text = generate_text(80, "the same")
    sites = [
        ("good", "a", 30, 1),
        ("good", "b", 30, 1),
        ("bad", "a", 30, 0),
        ("bad", "b", 30, 0),
    ]
    sites += [("sparse", "a", 1, 0), ("other", "a", 1, 1), ("new", "a", 0, None)]
    docs, labels = [], []
    for site_index, (host, path, num_labels, quality) in enumerate(sites):
        docs += [
            Doc(100 * site_index + n, text, path, host) for n in range(num_labels + 1)
        ]
        labels += [
            (100 * site_index + n, quality ^ (n % 10 == 0))
            for n in range(1, num_labels + 1)
        ]
    docs.append(Doc(700, text, "new path", "bad"))
    scored_df = score_quality(
        documents(spark, docs),
        spark.createDataFrame(make_labels_table(labels)),
        *get_source_and_language_columns(),
    )
    unlabelled_df = scored_df.filter("doc_id % 100 = 0")
    good, _, bad, _, sparse, _, new_host, new_path = values(
        unlabelled_df, "score", by="doc_id"
    )
    # Large sites retain their observed rates of 0.9 and 0.1. A single negative label is smoothed.
    assert (good, bad, new_path) == pytest.approx((0.9, 0.1, 0.1), abs=0.03)
    assert 0.1 < sparse < 0.4
    assert new_host == pytest.approx(0.5, abs=0.01)


def test_site_rates_match_leave_one_out_best_linear_predictions(spark):
    rows = generate_hierarchical_sample(12, seed=8)
    with configured(spark, {BROADCAST_ROWS: 0, SEGMENT_ROWS: 10}):
        rates_df, fit = with_site_rates(create_small_table(spark, rows, SITES_SCHEMA))
    assert fit.host_variance > 0 and fit.path_variance > 0
    sites = np.array([row[1] for row in rows])
    evidence = np.array([row[2] for row in rows])
    matches = sites[:, None] == sites[None]
    site_covariance = fit.host_variance * matches[
        ..., 0
    ] + fit.path_variance * matches.all(axis=2)
    precision_matrix = np.linalg.inv(site_covariance + fit.noise * np.eye(len(rows)))
    expected_rates = evidence - precision_matrix @ (evidence - fit.rate) / np.diag(
        precision_matrix
    )
    assert values(rates_df, "path_rate", by="doc_id") == pytest.approx(expected_rates)


def test_recovers_variance_components(spark):
    _, fit = with_site_rates(
        create_small_table(
            spark, generate_hierarchical_sample(800, seed=9), SITES_SCHEMA
        )
    )
    stddevs = np.sqrt([fit.host_variance, fit.path_variance, fit.noise])
    assert stddevs == pytest.approx([0.1, 0.05, 0.2], rel=0.1)


def test_non_null_text_gets_neutral_score_without_labels(spark):
    docs_df = documents(spark, [Doc(1, "some words"), Doc(2, None, source="other")])
    scored_df = score_quality(
        docs_df,
        spark.createDataFrame(make_labels_table([])),
        *get_source_and_language_columns(),
    )
    predictions = values(scored_df, "score", "kept", by="doc_id")
    assert predictions == [(pytest.approx(0.5), True), (0.0, False)]


def test_url_levels(spark):
    urls = [
        "https://WWW.A.example:8080/en/1/2?x=/y/",
        "http://m.a.example/1.html",
        "no url",
        None,
    ]
    urls_df = create_small_table(spark, [[url] for url in urls], "url string")
    assert [tuple(row) for row in urls_df.select(*url_levels("url")).collect()] == [
        ("a.example", "en"),
        ("m.a.example", ""),
        (None, None),
        (None, None),
    ]
