"""Detect toxic passages as the maximal scoring segments of a document's per-word log-odds.

A document-level average would dilute a single abusive paragraph in otherwise harmless text.
Instead, every segment that scores significantly higher than expected for clean text is reported,
and the document score is derived from the surprisal (negative log p-value) of those segments.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.arrays import (
    GOLDEN_RATIO_64,
    build_list_array,
    parent_indices,
    rolling_hashes,
    run_start_mask,
    build_struct_array,
)
from pagelake.llm.documents import (
    FieldArrays,
    slices,
    make_text_udf,
    with_struct_fields,
)
from pagelake.llm.segments import ExtremeValueDistribution, find_maximal_segments
from pagelake.llm.words import ALPHANUMERIC, SPAN_FIELDS, Pieces, TextBatch
from pagelake.workspace import materialized

_FEATURE_COUNT_SCHEMA = "feature bigint, stem bigint, toxic bigint, clean bigint"
_SCORE_SCHEMA = (
    f"n_words bigint, passages array<struct<{SPAN_FIELDS}, log_odds: double, p_value: double>>, "
    "score double"
)

# Scores are fixed-point integers (thousandths), so their sums do not depend on batching.
_SCORE_SCALE = 1000
# Out-of-vocabulary words must have a negative score, or segments would never terminate.
_MAX_BACKGROUND_SCORE = -0.01
# Prior mean of the calibration intercept and slope. Without labels, the fit returns these values.
_PRIOR_COEFFICIENTS = np.array([-3.0, 2.0])
_PRIOR_PRECISION = 0.1

_Values = TypeVar("_Values", Column, np.ndarray)


@dataclass(frozen=True)
class Training:
    """Hyperparameters for fitting the toxicity model."""

    # Maximum number of labelled training rows. Larger inputs are sampled by a hash of the ID. The
    # model holds the discriminative words of these rows, so this also bounds what is sent to tasks.
    max_rows: int = 50_000
    # Prefix length used as the stem, so that rare inflections share statistics with common ones.
    stem_bytes: int = 5
    # The Dirichlet prior's pseudo-count for each word.
    prior_count: float = 1.0
    # Feature selection: the minimum absolute log-odds, and the expected number of false positives.
    min_log_odds: float = 1.5
    chance_entries: float = 20.0
    # Significance level for reporting a passage, relative to clean text of its document's length.
    max_p_value: float = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of discriminative words and stems, keyed by hash, plus a background score."""

    features: pa.Array
    # In thousandths. The last entry is the background score for out-of-vocabulary words.
    log_odds: np.ndarray
    stem_bytes: int

    def segments(self, words: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end word indices and the total log-odds of each maximal segment."""
        feature_indices = (
            pc.index_in(keys, self.features)
            for keys in _hash_features(words, self.stem_bytes)
        )
        scores = self.log_odds[pc.coalesce(*feature_indices).fill_null(-1).to_numpy()]
        starts, ends, totals = find_maximal_segments(scores, words.bounds).T
        return starts, ends, totals / _SCORE_SCALE


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and a logistic calibration of surprisal."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    curve: np.ndarray
    min_surprise: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, config: Training = Training()
    ) -> Self:
        """Fit the model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

        Labels with a null in either column or with no matching document are ignored. A document
        with conflicting labels is treated as toxic. Unless both classes are present, the model
        reports no passages.
        """
        with materialized(
            _sample_training_examples(documents, labels, config.max_rows)
        ) as examples:
            return cls._calibrated(examples, _Counts.of(examples, config))

    @classmethod
    def _calibrated(cls, examples: DataFrame, counts: "_Counts") -> Self:
        """Calibrate the model on leave-one-out scores, so each example is scored as unseen text."""
        toxic, text = F.col("toxic"), F.col("text")
        leave_one_out_scores = F.when(
            toxic, _score_segments(counts.lexicon(less_toxic=1), F.when(toxic, text))
        ).otherwise(_score_segments(counts.lexicon(less_clean=1), F.when(~toxic, text)))
        scored = (
            with_struct_fields(examples, leave_one_out_scores).drop("text").toArrow()
        )
        is_toxic = scored["toxic"].to_numpy()
        n_words = scored["n_words"].to_numpy()
        score_lists = scored["scores"].combine_chunks()
        doc_indices = pc.list_parent_indices(score_lists).to_numpy()
        scores = score_lists.flatten().to_numpy()

        null_distribution = ExtremeValueDistribution.fit(
            scores[~is_toxic[doc_indices]], int(n_words[~is_toxic].sum())
        )
        surprisal = null_distribution.surprise(scores, n_words[doc_indices])
        min_surprisal = -math.log(counts.training.max_p_value)
        features = _build_calibration_features(
            doc_indices, surprisal * (surprisal >= min_surprisal), len(scored)
        )
        return cls(
            counts.lexicon(),
            null_distribution,
            _logistic_curve(features, is_toxic),
            min_surprisal,
        )

    def _score(self, batch: pa.Array) -> FieldArrays:
        words = _words(batch)
        starts, ends, log_odds = self.lexicon.segments(words)
        doc_indices = words.text_of(starts)
        surprisal = self.law.surprise(log_odds, words.counts[doc_indices])
        is_significant = surprisal >= self.min_surprise
        passages = build_struct_array(
            **words.spans(starts[is_significant], ends[is_significant]),
            log_odds=log_odds[is_significant],
            p_value=np.exp(-surprisal[is_significant]),
        )
        return {
            "n_words": words.counts,
            "passages": build_list_array(
                doc_indices[is_significant], len(batch), passages
            ),
            "score": _sigmoid(
                _build_calibration_features(
                    doc_indices[is_significant], surprisal[is_significant], len(batch)
                )
                @ self.curve
            ),
        }


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_words``, the significant ``passages`` and ``score``, the probability of toxicity.

    Reads only the text column and does not shuffle. Words are alphanumeric runs, with ASCII letters
    lowercased. All texts with no passages, including null and empty ones, get the same low score.
    """
    return with_struct_fields(
        documents, make_text_udf(model._score, _SCORE_SCHEMA)("text")
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample ``text`` and ``toxic`` training rows, removing near-duplicates within each class."""
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        with_struct_fields(
            labelled_df,
            make_text_udf(_near_duplicate_signature, "family bigint")("text"),
        )
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


@dataclass(frozen=True)
class _Counts:
    """Toxic and clean document frequencies of the candidate words and stems."""

    table: pa.Table
    toxic_total: int
    clean_total: int
    # Minimum log-likelihood ratio, against the base rate, for a word to be discriminative.
    min_evidence: float
    training: Training

    @classmethod
    def of(cls, examples: DataFrame, config: Training) -> Self:
        sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        occurrences = examples.mapInArrow(
            partial(_count_features, config.stem_bytes), _FEATURE_COUNT_SCHEMA
        )
        with materialized(
            occurrences.groupBy("feature", "stem").agg(*sum_exprs)
        ) as counts:
            is_stem = F.col("feature") == F.col("stem")
            toxic_total, clean_total, vocab_size = (
                counts.filter(~is_stem).agg(*sum_exprs, F.count("*")).fillna(0).first()
            )
            min_llr = math.log(max(vocab_size / config.chance_entries, math.e))

            # Select a superset of the discriminative features, covering the leave-one-out cases too.
            is_candidate = F.lit(False)
            for less_toxic, less_clean in ((0, 0), (1, 0), (0, 1)):
                adjusted = F.col("toxic") - less_toxic, F.col("clean") - less_clean
                adjusted = (F.greatest(count, F.lit(0)) for count in adjusted)
                is_candidate |= _is_discriminative(
                    *adjusted,
                    _smoothed_toxic_rate(toxic_total, clean_total),
                    min_llr,
                    config,
                    F.log,
                )
            candidate_stems = counts.filter(is_stem & is_candidate).select(
                "stem", F.lit(True).alias("inherits")
            )
            joined_df = counts.join(candidate_stems, "stem", "left")
            table = joined_df.filter(is_candidate | F.col("inherits")).toArrow()
        return cls(table.sort_by("feature"), toxic_total, clean_total, min_llr, config)

    def lexicon(self, less_toxic: int = 0, less_clean: int = 0) -> Lexicon:
        """Build a lexicon of posterior log-odds.

        A word's prior is centred on its stem's posterior if the stem is discriminative.
        """
        features, stems = (
            self.table[name].combine_chunks() for name in ("feature", "stem")
        )
        n_toxic = np.maximum(self.table["toxic"].to_numpy() - less_toxic, 0)
        n_clean = np.maximum(self.table["clean"].to_numpy() - less_clean, 0)
        base_rate = _smoothed_toxic_rate(self.toxic_total, self.clean_total)
        prior_count = self.training.prior_count
        is_discriminative = _is_discriminative(
            n_toxic, n_clean, base_rate, self.min_evidence, self.training, np.log
        )

        is_word = features.to_numpy() != stems.to_numpy()
        stem_indices = pc.index_in(stems, features).fill_null(-1).to_numpy()
        uses_stem_prior = (
            is_word & (stem_indices >= 0) & is_discriminative[stem_indices]
        )
        posterior = (n_toxic + prior_count * base_rate) / (
            n_toxic + n_clean + prior_count
        )
        prior_mean = np.where(uses_stem_prior, posterior[stem_indices], base_rate)
        odds = (
            (n_toxic + prior_count * prior_mean)
            / (n_clean + prior_count * (1 - prior_mean))
            * (1 - base_rate)
            / base_rate
        )

        in_lexicon = is_discriminative | uses_stem_prior
        toxic_oov_rate = 1 - n_toxic[in_lexicon & is_word].sum() / (
            self.toxic_total + 1
        )
        clean_oov_rate = 1 - n_clean[in_lexicon & is_word].sum() / (
            self.clean_total + 1
        )
        background_score = min(
            math.log(toxic_oov_rate / clean_oov_rate), _MAX_BACKGROUND_SCORE
        )
        log_odds = np.rint(
            _SCORE_SCALE * np.append(np.log(odds[in_lexicon]), background_score)
        ).astype(np.int64)
        return Lexicon(features.filter(in_lexicon), log_odds, self.training.stem_bytes)


def _smoothed_toxic_rate(n_toxic: int, n_clean: int) -> float:
    return (n_toxic + 1) / (n_toxic + n_clean + 2)


def _is_discriminative(
    n_toxic: _Values,
    n_clean: _Values,
    base_rate: float,
    min_llr: float,
    config: Training,
    log_fn: Callable[[_Values], _Values],
) -> _Values:
    """Check whether the counts deviate from the toxic ``base_rate`` of all words.

    Both the log-likelihood ratio (LLR) and the absolute log-odds must reach their thresholds.
    """
    total = n_toxic + n_clean
    prior_count = config.prior_count
    epsilon = 1e-9
    llr = n_toxic * log_fn((n_toxic + epsilon) / (total * base_rate + epsilon))
    llr += n_clean * log_fn((n_clean + epsilon) / (total * (1 - base_rate) + epsilon))
    log_odds = log_fn(
        (n_toxic / base_rate + prior_count) / (n_clean / (1 - base_rate) + prior_count)
    )
    return (llr >= min_llr) & (log_odds * log_odds >= config.min_log_odds**2)


def _words(batch: pa.Array) -> Pieces:
    return TextBatch.of(batch, lower=True).words(ALPHANUMERIC)


def _hash_features(words: Pieces, stem_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and stem hashes. The two differ even when a word equals its stem."""
    return words.hashes().view(np.int64), ~words.hashes(stem_bytes).view(np.int64)


def _near_duplicate_signature(batch: pa.Array) -> FieldArrays:
    """XOR each text's min and max word trigram hashes, which near-duplicates usually share."""
    words = _words(batch)
    trigram_hashes = rolling_hashes(words.hashes(), words.bounds, 3)
    has_words = words.counts > 0
    signatures = np.zeros(len(batch), np.uint64)
    for reducer in (np.minimum, np.maximum):
        signatures[has_words] ^= reducer.reduceat(
            trigram_hashes, words.bounds[:-1][has_words]
        )
    return {"family": signatures.view(np.int64)}


def _count_features(
    stem_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each feature once per document, so that no single document can make it discriminative."""
    for batch in batches:
        for row_slice in slices(batch["text"]):
            words = _words(batch["text"][row_slice])
            doc_indices = parent_indices(words.bounds)
            labels = batch["toxic"][row_slice].cast(pa.int64()).to_numpy()[doc_indices]
            word_hashes, stem_hashes = _hash_features(words, stem_bytes)
            for features in (word_hashes, stem_hashes):
                dedup_keys = (
                    features.view(np.uint64)
                    + doc_indices.view(np.uint64) * GOLDEN_RATIO_64
                )
                sort_order = np.argsort(dedup_keys)
                unique_indices = sort_order[run_start_mask(dedup_keys[sort_order])]
                columns = [
                    features[unique_indices],
                    stem_hashes[unique_indices],
                    labels[unique_indices],
                    1 - labels[unique_indices],
                ]
                yield pa.record_batch(
                    columns, names=["feature", "stem", "toxic", "clean"]
                )


def _score_segments(lexicon: Lexicon, text: Column) -> Column:
    def score_batch(batch: pa.Array) -> FieldArrays:
        words = _words(batch)
        starts, _, log_odds = lexicon.segments(words)
        scores = build_list_array(words.text_of(starts), len(batch), log_odds)
        return {"n_words": words.counts, "scores": scores}

    return make_text_udf(score_batch, "n_words bigint, scores array<double>")(text)


def _build_calibration_features(
    text: np.ndarray, surprisal: np.ndarray, n_documents: int
) -> np.ndarray:
    """Build the design matrix: an intercept and log1p of each document's total passage surprisal."""
    return np.c_[
        np.ones(n_documents), np.log1p(np.bincount(text, surprisal, n_documents))
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logistic_curve(evidence: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_toxic, -1, 1) * (evidence @ weights)
        penalty = _PRIOR_PRECISION * np.sum((weights - _PRIOR_COEFFICIENTS) ** 2) / 2
        return np.logaddexp(0, margins).sum() + penalty

    weights = _PRIOR_COEFFICIENTS
    while True:
        probabilities = _sigmoid(evidence @ weights)
        gradient = evidence.T @ (probabilities - is_toxic) + _PRIOR_PRECISION * (
            weights - _PRIOR_COEFFICIENTS
        )
        hessian = (
            evidence.T * probabilities * (1 - probabilities)
        ) @ evidence + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < 1e-9:
            return (weights - step).round(4)
        weights = weights - step
