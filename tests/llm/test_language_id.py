import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from platewatch.llm import queries
from platewatch.llm.chain_crf import LinearChainBatch, weight_count
from platewatch.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    Doc,
    write_data_dir,
    documents,
    load_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import values

# Three synthetic languages with overlapping syllable sets.
SYLLABLES = {
    "aa": "ka lo mi na tu ri ho pa".split(),
    "bb": "sch ein ung ber zu mi na".split(),
    "cc": "eau ou tré que lo ri è".split(),
}
LEXICONS = [pa.array(["ka"]), pa.array(["ein", "ka"]), pa.array([], pa.string())]
TEXTS = pa.array(["Ka, lo 12 ein schung", None, "eau", "", "tré ka mi ou"])


@pytest.fixture(scope="module")
def weights():
    return (
        np.random.default_rng(6).normal(0, 0.3, (3, weight_count(3))).astype(np.float32)
    )


def compute_path_probabilities(text, weights):
    """Return all label sequences and their probabilities, scoring emissions per isolated word."""
    emissions = LinearChainBatch(
        pa.array(text.split()), weights, LEXICONS
    ).marginals.astype(float)
    paths = np.array(list(product(range(3), repeat=emissions.shape[1])))
    transition_scores = (
        weights[:, -3:].astype(float)[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    probs = emissions[paths, np.arange(emissions.shape[1])].prod(axis=1) * np.exp(
        transition_scores
    )
    return paths, probs / probs.sum()


def test_forward_backward_matches_brute_force_marginals(weights):
    expected = [
        [probs @ (paths == label) for label in range(3)]
        for paths, probs in (
            compute_path_probabilities(text, weights)
            for text in TEXTS.to_pylist()
            if text
        )
    ]
    marginals = LinearChainBatch(TEXTS, weights, LEXICONS).marginals
    assert marginals == pytest.approx(np.hstack(expected), abs=1e-5)


def test_log_likelihood_gradient_matches_finite_difference(weights):
    label_sequences = [[0, 0, 0, 1, 1], [2], [2, 0, 0, 2]]

    def log_likelihood(weights):
        distributions = (
            compute_path_probabilities(text, weights)
            for text in TEXTS.to_pylist()
            if text
        )
        return sum(
            np.log(probs[(paths == labels).all(axis=1)][0])
            for (paths, probs), labels in zip(distributions, label_sequences)
        )

    gradient = LinearChainBatch(TEXTS, weights, LEXICONS).gradient(
        np.concatenate(label_sequences)
    )
    step = np.random.default_rng(7).normal(0, 1e-3, weights.shape).astype(np.float32)
    central_difference = (
        log_likelihood(weights + step) - log_likelihood(weights - step)
    ) / 2
    assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-2)


def test_predicts_language_of_held_out_documents(spark, tmp_path, data_dir):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_langs = {doc.doc_id: doc.lang for doc in load_documents(data_dir)}
    masked_docs = [
        doc._replace(lang="leak") if is_held_out(doc.doc_id) else doc
        for doc in load_documents(data_dir)
    ]
    input_dir = write_data_dir(tmp_path, [*masked_docs, *make_edge_case_documents()])
    result = queries.language_id(spark, input_dir).collect()
    assert len(result) == len(masked_docs) + len(make_edge_case_documents())
    assert all(
        row.held_out == is_held_out(row.doc_id)
        for row in result
        if row.doc_id is not None
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "leak" for row in result)
    undetermined_ids = {row.doc_id for row in result if row.lang_pred == "und"}
    assert undetermined_ids == {9001, 9002, 9003, 9005, None}
    held_out_rows = [row for row in result if row.held_out and row.doc_id in true_langs]
    assert (
        np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out_rows])
        > 0.97
    )


def test_detects_language_switches_within_document(spark):
    docs = [
        Doc(None, generate_text(60, (lang, n), syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    model = train_language_model(documents(spark, docs))
    self_transitions = np.diag(model.weights[:, -3:])
    min_transitions = model.weights[:, -3:].min(axis=1)
    assert (self_transitions > min_transitions + 1).all()

    lengths = {"aa": 60, "cc": 15, "bb": 25}
    parts = [
        generate_text(count, "new", SYLLABLES[lang]) for lang, count in lengths.items()
    ]
    mixed_df = documents(
        spark, [Doc(1, " ".join(parts)), Doc(2, "?"), Doc(3, None)]
    ).repartition(3)
    (lang, score, spans), *other_rows = values(
        identify_languages(mixed_df, model), "lang_pred", "score", "spans", by="doc_id"
    )
    assert (lang, score) == ("aa", pytest.approx(0.6, abs=0.03))
    assert [span.lang for span in spans] == ["aa", "cc", "bb"]
    assert [span.end for span in spans] == pytest.approx([60, 75, 100], abs=1)
    assert other_rows == [("und", 0.0, [])] * 2


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [Doc(1, "some words", None)])
    result = identify_languages(docs_df, train_language_model(docs_df))
    assert values(result, "lang_pred", "score", "spans", by="doc_id") == [
        ("und", 0.0, [])
    ]
