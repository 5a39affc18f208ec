"""Word- and document-level language identification with a conditional random field (CRF).

Corpora only have document-level language labels. To learn language switches, training sequences are
built by concatenating short runs of words from documents in different languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from platewatch.llm.batches import (
    split_batches,
    list_array,
    configure_session,
    run_offsets,
)
from platewatch.llm.chain_crf import LinearChainBatch, normalize_words, weight_count
from platewatch.llm.expressions import WORD, find_all
from platewatch.shipping import broadcast
from platewatch.sources.scratch import materialize

UNDETERMINED = "und"

_RUN_WORDS = range(3, 30)
_RUNS_PER_DOCUMENT = 4
_RUNS_PER_CHAIN = 8
_RUNS_PER_STEP = 128
_NUM_MINI_BATCHES = 50
_LEARNING_RATE = 0.3
_SHARDS = 4
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_RESULT_SCHEMA = (
    "doc_id long, lang_pred string, score double,"
    " spans array<struct<start: long, end: long, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with a row of `weights` (1 MB) and a frequent-word lexicon per language."""

    languages: list[str]
    weights: np.ndarray
    lexicons: list[pa.Array]


def train_language_model(
    docs: DataFrame,
    runs_per_language: int = 4000,
    steps: int = 40,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on `text` and `lang` only, using at most `runs_per_language` runs of 3 to 29 words.

    Runs are sampled from any position by text hash, so duplicates count once and row order does not
    matter. Each shard is trained for `steps` AdaGrad steps, and the weights are averaged. Rows with
    a null language or no letters are skipped; if no rows remain, the model has no languages. Raises
    `ValueError` if there are more than `max_languages` distinct labels.
    """
    configure_session(docs.sparkSession)
    has_letter = col("text").rlike(r"\p{L}")
    labelled = docs.select("lang", "text").filter(isnotnull("lang") & has_letter)
    doc_counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    doc_counts = dict(doc_counts.orderBy("lang").take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    languages = list(doc_counts)
    weights = np.zeros((len(languages), weight_count(len(languages))), np.float32)
    if not languages:
        return LanguageModel([], weights, [])

    runs = materialize(_sample_runs(labelled, doc_counts, runs_per_language), "runs")
    lexicons = _build_lexicons(runs, len(languages))

    def fit_shard(shard: pa.Table) -> pa.Table:
        fitted = _fit_weights(shard.sort_by("draw"), lexicons, steps).ravel()
        return pa.table({"cell": np.flatnonzero(fitted), "weight": fitted[fitted != 0]})

    num_shards = min(_SHARDS, 1 + runs.count() // (4 * _RUNS_PER_STEP))
    mean_weights = (
        runs.withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "cell long, weight float")
        .groupBy("cell")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
    )
    weights.ravel()[mean_weights["cell"].to_numpy()] = mean_weights["weight"].to_numpy()
    return LanguageModel(languages, weights, lexicons)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for each row, using only its full text.

    Forward-backward computes per-word language probabilities. `lang_pred` is the language with the
    highest mean probability over words containing a letter, and `score` is that mean. `spans` holds
    the `start` and `end` word offsets and `lang` of each run of words with the same top language.

    Null texts and texts without letters get `und`, score 0 and no spans, as do all texts if the
    model has no languages. Null and duplicate ids are passed through; other columns are ignored.
    """
    configure_session(docs.sparkSession)
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            predictions = _predict_languages(batch["text"], broadcast_model.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        predict_batches, _RESULT_SCHEMA
    )


def _sample_runs(
    labelled: DataFrame, doc_counts: dict[str, int], runs_per_language: int
) -> DataFrame:
    """Sample runs of `words`, each with a language index `label` and a pseudo-random `draw`."""
    label = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    fractions = [
        1.5 * runs_per_language / _RUNS_PER_DOCUMENT / count
        for count in doc_counts.values()
    ]
    is_sampled = pmod(xxhash64("text"), lit(2**52)) < lit(fractions)[label] * 2**52
    length = _RUN_WORDS.start + pmod(xxhash64("draw", lit("length")), len(_RUN_WORDS))
    num_starts = greatest(size("words") - length + 1, lit(1))
    start = pmod(xxhash64("draw", lit("start")), num_starts)
    run_hashes = array(*(xxhash64("text", lit(n)) for n in range(_RUNS_PER_DOCUMENT)))
    runs = (
        labelled.filter(is_sampled)
        .select(
            label.alias("label"), find_all(col("text"), WORD).alias("words"), "text"
        )
        .select("label", "words", explode(run_hashes).alias("draw"))
        .withColumn(
            "words", F.slice("words", (start + 1).cast("int"), length.cast("int"))
        )
        .distinct()
    )
    # Split the per-language limit across salt buckets so no task processes an entire language.
    num_buckets = min(_NUM_MINI_BATCHES, runs_per_language)
    window = Window.partitionBy(
        "label", pmod(xxhash64("draw"), lit(num_buckets))
    ).orderBy("draw")
    ranked = runs.withColumn("place", row_number().over(window))
    return ranked.filter(col("place") <= runs_per_language // num_buckets).drop("place")


def _build_lexicons(runs: DataFrame, num_languages: int) -> list[pa.Array]:
    """Collect each language's frequent words, which total at most a third of the sampled words."""
    counts = (
        runs.select("label", explode("words").alias("word"))
        .groupBy("label", "word")
        .count()
    )
    # Exclude words seen only once or twice to avoid overfitting.
    frequent = counts.filter(col("count") > 2).toArrow()
    words_by_lang = (
        frequent["word"].filter(pc.equal(frequent["label"], n))
        for n in range(num_languages)
    )
    return [
        pc.unique(normalize_words(words.combine_chunks())) for words in words_by_lang
    ]


def _fit_weights(runs: pa.Table, lexicons: list[pa.Array], steps: int) -> np.ndarray:
    weights = np.zeros((len(lexicons), weight_count(len(lexicons))), np.float32)
    squared_grad_sum = np.ones_like(weights)
    rng = np.random.default_rng(0)
    for _ in range(steps):
        batch = runs.take(rng.integers(len(runs), size=_RUNS_PER_STEP))
        words = batch["words"].combine_chunks()
        sequences = list_array(
            words.values, words.offsets.to_numpy()[::_RUNS_PER_CHAIN]
        )
        labels = np.repeat(batch["label"].to_numpy(), words.value_lengths().to_numpy())
        chains = LinearChainBatch(pc.binary_join(sequences, " "), weights, lexicons)
        grad = chains.gradient(labels).astype(np.float32)
        squared_grad_sum += grad * grad
        weights += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return weights


def _predict_languages(
    texts: pa.Array, model: LanguageModel
) -> dict[str, pa.Array | np.ndarray]:
    if not model.languages:
        empty_spans = pa.array([[]] * len(texts), pa.list_(_SPAN_TYPE))
        undetermined = pa.repeat(UNDETERMINED, len(texts))
        return {
            "lang_pred": undetermined,
            "score": np.zeros(len(texts)),
            "spans": empty_spans,
        }
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    chains = LinearChainBatch(texts, model.weights, model.lexicons)
    doc_offsets = chains.words.bounds
    doc_indices = np.repeat(np.arange(len(texts)), chains.words.counts)
    masked_marginals = chains.marginals * chains.has_letter
    prob_sums = np.array(
        [np.bincount(doc_indices, probs, len(texts)) for probs in masked_marginals]
    )
    has_prediction = prob_sums.any(axis=0)

    labels = chains.marginals.argmax(axis=0)
    span_offsets = run_offsets(doc_indices * len(lang_codes) + labels)
    span_mask = has_prediction[doc_indices[span_offsets[:-1]]]
    starts = span_offsets[:-1][span_mask]
    ends = span_offsets[1:][span_mask]
    doc_starts = doc_offsets[doc_indices[starts]]
    fields = [starts - doc_starts, ends - doc_starts, lang_codes.take(labels[starts])]
    spans = pa.StructArray.from_arrays(fields, fields=list(_SPAN_TYPE))
    return {
        "lang_pred": lang_codes.take(
            np.where(has_prediction, prob_sums.argmax(axis=0), len(model.languages))
        ),
        "score": prob_sums.max(axis=0)
        / np.where(has_prediction, prob_sums.sum(axis=0), 1.0),
        "spans": list_array(spans, np.searchsorted(starts, doc_offsets)),
    }
