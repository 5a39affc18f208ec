import numpy as np
import pytest

import corpus_pipeline
from platewatch.llm import queries
from platewatch.sources.scratch import materialize
from tests.llm.corpus import (
    Doc,
    make_arrow_table,
    write_data_dir,
    make_edge_case_documents,
    generate_text,
)

QUESTION = generate_text(30, "question")
# Fake credential for testing.
SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def write_corpus_dir(directory, docs):
    return write_data_dir(
        directory,
        docs,
        benchmark=make_arrow_table([(1, QUESTION)], item_id="int64", text="string"),
        labels=make_arrow_table([], doc_id="int64", quality="int32", toxic="int32"),
        pages=make_arrow_table([], page_id="int64", url="string", html="string"),
    )


def test_packed_tokens_reflect_filtering_and_redaction(spark, tmp_path, tokenizer):
    clean_docs = [Doc(n, generate_text(200, n)) for n in range(60)]
    doc_with_secret = Doc(100, f'{generate_text(200, "leak")} token = "{SECRET}"')
    docs_to_drop = [
        Doc(-1, clean_docs[0].text.upper()),
        Doc(101, "too short"),
        Doc(102, clean_docs[1].text),
        Doc(103, clean_docs[2].text + " and a little more"),
        Doc(104, f"{generate_text(200, 'quiz')} {QUESTION}"),
        Doc(None, None, None, None),
        clean_docs[3],
    ]
    pieces_df = corpus_pipeline.run(
        spark, write_corpus_dir(tmp_path, [*clean_docs, doc_with_secret, *docs_to_drop])
    )

    ids_by_doc = {}
    for piece in pieces_df.orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    redacted_doc = doc_with_secret._replace(
        text=doc_with_secret.text.replace(SECRET, "[SECRET]")
    )
    assert ids_by_doc == {
        doc.doc_id: [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2]
        for doc in [*clean_docs, redacted_doc]
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_handles_edge_cases_and_preserves_schema(
    with_siblings, tmp_path, stage
):
    input_dir = write_corpus_dir(tmp_path, make_edge_case_documents())

    def run_stage(spark, stage):
        docs_df = queries.read_corpus_table(spark, input_dir)
        return docs_df, materialize(stage(spark, docs_df, input_dir), "kept")

    docs_df, filtered_df = with_siblings(run_stage)
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.filter("doc_id = 9011 AND n_chars = length(text)").count() == 2


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_scan,
        queries.jaccard_join,
        queries.decontamination,
        queries.quality_rules,
        queries.warc_round_trip,
        queries.token_files,
        queries.quality_classifier,
        queries.packing,
        queries.language_id,
        queries.substring_dedup,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(with_siblings, tmp_path, query):
    input_dir = write_corpus_dir(tmp_path, [])
    assert with_siblings(lambda spark, query: query(spark, input_dir).collect()) == []
