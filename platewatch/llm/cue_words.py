"""Select the words most predictive of a label as features for a linear classifier.

In this module, a word is a lower-cased run of Unicode letters and marks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, greatest, lit, log, posexplode
from pyspark.sql.types import StructType

from platewatch.llm.batches import (
    TokenizedTexts,
    split_batches,
    list_array,
    configure_session,
    run_offsets,
)
from platewatch.operators.ranking import rank_rows

# G-test critical value: a word that is independent of a label reaches it with probability 0.0001.
_MIN_G_STATISTIC = 15.1


def find_cue_words(labelled_docs: DataFrame, top_k: int) -> list[str]:
    """Select the `top_k` words in `text` most associated with each position in the `labels` array.

    Labels are 0, 1 or null. Words are ranked by a G-test (Dunning, 1993) on document frequencies,
    and those that are not statistically significant are dropped.
    """
    configure_session(labelled_docs.sparkSession)
    non_null_labels = labelled_docs.select(
        posexplode("labels").alias("label", "value")
    ).dropna()
    totals = (
        non_null_labels.groupBy("label").agg(F.count("*"), F.sum("value")).collect()
    )
    if not totals:
        return []
    count_cols = [
        f"{prefix}_{label}" for label, *_ in totals for prefix in ("rows", "ones")
    ]

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vocabulary, doc_indices, codes = _doc_word_pairs(batch["text"])
            counts = []
            for label, *_ in totals:
                values = (
                    pc.list_element(batch["labels"], label)
                    .fill_null(-1)
                    .to_numpy()[doc_indices]
                )
                for mask in (values >= 0, values == 1):
                    counts.append(np.bincount(codes[mask], minlength=len(vocabulary)))
            yield pa.record_batch([vocabulary, *counts], ["word", *count_cols])

    def g_statistic(label: int, total_rows: int, total_positives: float) -> Column:
        rows = F.sum(f"rows_{label}")
        positives = F.sum(f"ones_{label}")
        alt_loglik = _log_likelihood(positives, rows) + _log_likelihood(
            total_positives - positives, total_rows - rows
        )
        return 2 * (alt_loglik - _log_likelihood(lit(total_positives), lit(total_rows)))

    significant_words = (
        labelled_docs.select("text", "labels")
        .mapInArrow(
            count_doc_frequencies,
            ", ".join(["word string", *(f"{name} long" for name in count_cols)]),
        )
        .groupBy("word")
        .agg(array(*(g_statistic(*total) for total in totals)).alias("by_label"))
        .select("word", posexplode("by_label").alias("label", "g"))
        .filter(col("g") >= _MIN_G_STATISTIC)
    )
    top_words = rank_rows(
        significant_words, [desc("g"), "word"], top_k, within=["label"]
    )
    return sorted({row.word for row in top_words.select("word").collect()})


def with_cue_vector(docs: DataFrame, cue_words: Sequence[str]) -> DataFrame:
    """Replace `text` with `cues`, a sparse binary vector marking which cue words it contains."""
    configure_session(docs.sparkSession)
    cue_array = pa.array(cue_words, pa.string())

    def extract_cue_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vocabulary, doc_indices, codes = _doc_word_pairs(batch["text"])
            is_cue = pc.is_in(vocabulary, cue_array).to_numpy(zero_copy_only=False)[
                codes
            ]
            bounds = np.searchsorted(doc_indices[is_cue], np.arange(len(batch) + 1))
            matched_words = list_array(vocabulary.take(codes[is_cue]), bounds)
            yield batch.drop_columns("text").append_column("words", matched_words)

    schema = StructType(
        [*docs.drop("text").schema, *StructType.fromDDL("words array<string>")]
    )
    # The vocabulary must not be empty. The empty string is a safe placeholder: no word matches it.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(cue_words) or [""], "words", "cues"
    )
    return vectorizer.transform(docs.mapInArrow(extract_cue_words, schema)).drop(
        "words"
    )


def _doc_word_pairs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the sorted, distinct (document index, word code) pairs."""
    raw_tokens = TokenizedTexts(texts)
    lowered = pc.utf8_lower(raw_tokens.vocabulary.cast(pa.string()))
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(has_non_alpha), r"[^\pL\pM]+", " "
    )
    words = TokenizedTexts(pc.replace_with_mask(lowered, has_non_alpha, cleaned))
    codes_by_token = list_array(words.codes, words.bounds).take(raw_tokens.codes)
    bounds = codes_by_token.offsets.to_numpy()[raw_tokens.bounds]
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = np.sort(doc_indices << 32 | codes_by_token.values.to_numpy())
    pairs = pairs[run_offsets(pairs)[:-1]]
    return words.vocabulary, pairs >> 32, pairs & (2**32 - 1)


def _log_likelihood(positives: Column, total: Column) -> Column:
    """Return the Bernoulli log-likelihood of `positives` out of `total` at the observed rate."""

    def x_log_x(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return x_log_x(positives) + x_log_x(total - positives) - x_log_x(total)
