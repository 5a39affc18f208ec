"""Score document quality from text features and site-level priors.

A logistic regression on text statistics and cue words scores each document. Its odds assume the
corpus-wide base rate; `site_priors` replaces that prior with the rate for the host and path.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from platewatch.llm.cue_words import find_cue_words, with_cue_vector
from platewatch.llm.documents import join_with_auto_broadcast
from platewatch.llm.expressions import let, text_or_empty
from platewatch.llm.site_priors import with_site_rates
from platewatch.llm.text_statistics import text_counts, text_ratios
from platewatch.models.fitting import fit_for_scoring
from platewatch.operators.joins import lookup_join
from platewatch.session import compute_num_partitions
from platewatch.sources.scratch import materialize

# Clip site rates this far from 0 and 1 so the prior never fully overrides a document's text score.
_PROBABILITY_EPSILON = 0.01
_REG_PARAM = 1e-3


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    flaws: Sequence[str] = (),
    training_rows: int = 100_000,
    max_cue_words: int = 500,
) -> DataFrame:
    """Return `doc_id`, `text_score`, `host_rate`, `path_rate`, `score` and `kept` for each row.

    `labels` has a `quality` of 0 or 1 for some values of `doc_id`. A hash-based sample of up to
    roughly `training_rows` of them is used to select up to `max_cue_words` words per label and fit
    the classifier that produces `text_score`. Site rates are leave-one-out estimates that use
    labels where available. `score` is the posterior probability of good quality. For web pages,
    take `host` and `path` from `site_priors.url_levels`.

    `flaws` lists extra label columns, such as `toxic`, where 1 rejects a text regardless of its
    quality. Each is scored the same way and adds a posterior `<flaw>_score` and a boolean `<flaw>`,
    true above 0.5. A document is `kept` if its `score` is at least 0.5 and no flaw is flagged.

    Null or wordless texts score 0 and have no flaws. Null hosts and paths count as regular sites.
    Null or conflicting labels are ignored, and rows with the same id share its label. Unless both
    classes are present the text score is constant, and a flaw with no positive labels is never
    flagged. Other columns are ignored, and empty input yields an empty result.
    """
    site = struct(host.alias("host"), path.alias("path")).alias("site")
    consensus = materialize(_consensus_labels(labels, ["quality", *flaws]), "labels")
    sample_fraction = training_rows / max(consensus.count(), 1)
    is_sampled = pmod(xxhash64("doc_id"), lit(2**52)) < sample_fraction * 2**52
    sampled_docs = join_with_auto_broadcast(
        docs.select("doc_id", "text"), consensus.filter(is_sampled), "doc_id", "inner"
    )
    with_counts = docs.select(
        "doc_id", "text", site, let(text_or_empty(), text_counts).alias("counts")
    )
    doc_stats = materialize(
        with_cue_vector(with_counts, find_cue_words(sampled_docs, max_cue_words)),
        "counts",
    )

    features = _with_features(
        lookup_join(doc_stats, consensus, "doc_id", spread_by="counts")
    )
    training_set = features.filter(is_sampled & isnotnull("labels")).select(
        "labels", "features"
    )
    num_partitions = compute_num_partitions(docs.sparkSession, training_set.count())
    training_set = materialize(training_set.repartition(num_partitions), "sample")
    prior_rates = [0.5, *(0.0 for _ in flaws)]
    for label_idx, prior_rate in enumerate(prior_rates):
        features = _with_text_score(features, training_set, label_idx, prior_rate)
    scored = materialize(features.drop("counts", "features"), "scores")
    for label_idx in range(len(prior_rates)):
        scored = _with_posterior(scored, label_idx)

    output_cols = {
        name: col(f"{name}_0")
        for name in ("text_score", "host_rate", "path_rate", "score")
    }
    output_cols["kept"] = F.round("score_0", 9) >= 0.5
    for label_idx, flaw in enumerate(flaws, 1):
        output_cols[f"{flaw}_score"] = col(f"score_{label_idx}")
        output_cols[flaw] = F.round(f"score_{label_idx}", 9) > 0.5
        output_cols["kept"] &= ~output_cols[flaw]
    return scored.select(
        "doc_id", *(column.alias(name) for name, column in output_cols.items())
    )


def _consensus_labels(labels: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return a `labels` array per `doc_id`, with nulls for missing or conflicting labels."""
    means = (avg(col(name).cast("double")) for name in label_cols)
    consensus = array(*(when(mean.isin(0, 1), mean) for mean in means))
    return labels.groupBy("doc_id").agg(consensus.alias("labels"))


def _with_features(doc_stats: DataFrame) -> DataFrame:
    """Assemble the text statistics and `cues` into a `features` vector, and drop `cues`."""
    counts = col("counts")
    smoothed_word_count = counts["n_words"] + 1
    statistics = text_ratios(counts) | {
        "log_words": log(smoothed_word_count),
        "shortness": 1 / sqrt(smoothed_word_count),
        "repeats": counts["n_repeat_words"] / smoothed_word_count,
    }
    assembler = VectorAssembler(inputCols=[*statistics, "cues"], outputCol="features")
    return assembler.transform(doc_stats.withColumns(statistics)).drop(
        "cues", *statistics
    )


def _with_text_score(
    features: DataFrame, training_set: DataFrame, label_idx: int, prior_rate: float
) -> DataFrame:
    """Add `text_score_<label_idx>`.

    If a class is missing from `training_set`, use the positive rate smoothed toward `prior_rate`.
    """
    labelled = training_set.select(
        col("labels")[label_idx].alias("label"), "features"
    ).dropna()
    num_rows, num_positives = labelled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    scored = features
    probability = lit((num_positives + 2 * prior_rate) / (num_rows + 2))
    if 0 < num_positives < num_rows:
        model = fit_for_scoring(
            LogisticRegression(regParam=_REG_PARAM, maxIter=60, tol=1e-5), labelled
        )
        scored = model.transform(features)
        probability = vector_to_array("probability")[1]
    text_score = when(col("counts.n_words") > 0, probability).otherwise(0.0)
    return scored.select(*features.columns, text_score.alias(f"text_score_{label_idx}"))


def _with_posterior(scored: DataFrame, label_idx: int) -> DataFrame:
    """Add `host_rate_<label_idx>`, `path_rate_<label_idx>` and `score_<label_idx>`."""
    text_score = col(f"text_score_{label_idx}")
    evidence = coalesce(col("labels")[label_idx], text_score)
    with_rates, hierarchy = with_site_rates(scored.withColumn("evidence", evidence))
    weighted = text_score * _odds(col("path_rate")) / _odds(lit(hierarchy.rate))
    return with_rates.select(
        *scored.columns,
        *(
            col(rate).alias(f"{rate}_{label_idx}")
            for rate in ("host_rate", "path_rate")
        ),
        (weighted / (weighted + (1 - text_score))).alias(f"score_{label_idx}"),
    )


def _odds(rate: Column) -> Column:
    clipped = least(
        greatest(rate, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return clipped / (1 - clipped)
