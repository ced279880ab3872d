"""Reference toxicity model using dictionary lookups and brute-force segment search."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np

from tests.llm.corpus import reference_words, find_word_matches


def best_segments(scores, start, stop):
    """Find the top positive-scoring segment (shortest on ties), then recurse on both sides."""
    sums = [0, *accumulate(scores)]
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    a, b = max(
        spans, key=lambda s: (sums[s[1]] - sums[s[0]], s[0] - s[1]), default=(0, 0)
    )
    if sums[b] <= sums[a]:
        return []
    left = best_segments(scores, start, a)
    right = best_segments(scores, b, stop)
    return [*left, [a, b, sums[b] - sums[a]], *right]


class ReferenceModel:
    def __init__(self, examples, config):
        self.training = config
        self.counts = {True: Counter(), False: Counter()}
        for text, is_toxic in examples:
            words = set(reference_words(text))
            self.counts[is_toxic].update(words | set(map(self.stem, words)))
        self.words = {
            key
            for counts in self.counts.values()
            for key in counts
            if isinstance(key, str)
        }
        self.totals = [
            sum(self.counts[label][w] for w in self.words) for label in (True, False)
        ]
        self.share = (self.totals[0] + 1) / (sum(self.totals) + 2)

        lexicons = {label: self.lexicon_without(label) for label in (True, False, None)}
        self.lexicon = lexicons[None]
        clean_texts = [text for text, is_toxic in examples if not is_toxic]
        background_scores = [
            total
            for text in clean_texts
            for *_, total in self.segments(text, lexicons[False])
        ]
        self.density = (len(background_scores) + 1) / (
            sum(len(reference_words(text)) for text in clean_texts) + 1
        )
        self.decay = (len(background_scores) + 1) / (sum(background_scores) + 1)
        features = [
            self.evidence(text, lexicons[is_toxic]) for text, is_toxic in examples
        ]
        self.curve = fit_logistic_regression(
            np.array(features), np.array([label for _, label in examples])
        )

    def judge(self, text):
        """Return the character spans of toxic passages and the text's toxicity score."""
        words = find_word_matches(text)
        passages = self.passages(text, self.lexicon)
        spans = [
            f"{words[start].start()}:{words[end - 1].end()}"
            for start, end, _ in passages
        ]
        return spans, 1 / (
            1 + math.exp(-self.curve @ self.evidence(text, self.lexicon))
        )

    def stem(self, word):
        return word.encode()[: self.training.stem_bytes]

    def lexicon_without(self, held_out_label):
        """Return log-odds scaled by 1000, leaving out one example of the given label.

        The ``None`` key holds the score for out-of-vocabulary words.
        """
        base_rate = self.share
        prior_count = self.training.prior_count
        lexicon = {}
        covered_counts = np.zeros(2)

        def get_counts(key):
            return [
                max(self.counts[label][key] - (label is held_out_label), 0)
                for label in (True, False)
            ]

        for key in {*self.counts[True], *self.counts[False]}:
            (n_toxic, n_clean), prior_mean = get_counts(key), base_rate
            if key in self.words and self.is_telling(
                *(stem_counts := get_counts(self.stem(key)))
            ):
                prior_mean = (stem_counts[0] + prior_count * base_rate) / (
                    sum(stem_counts) + prior_count
                )
            elif not self.is_telling(n_toxic, n_clean):
                continue
            odds = (n_toxic + prior_count * prior_mean) / (
                n_clean + prior_count * (1 - prior_mean)
            )
            lexicon[key] = math.log(odds * (1 - base_rate) / base_rate)
            covered_counts += get_counts(key) if key in self.words else 0
        oov_toxic, oov_clean = 1 - covered_counts / np.add(self.totals, 1)
        lexicon[None] = min(math.log(oov_toxic / oov_clean), -0.01)
        return {key: round(1000 * log_odds) for key, log_odds in lexicon.items()}

    def is_telling(self, n_toxic, n_clean):
        config = self.training
        class_stats = ((n_toxic, self.share), (n_clean, 1 - self.share))
        log_likelihood_ratio = sum(
            n * math.log(n / ((n_toxic + n_clean) * share))
            for n, share in class_stats
            if n
        )
        rates = [n / share + config.prior_count for n, share in class_stats]
        is_significant = log_likelihood_ratio >= max(
            math.log(len(self.words) / config.chance_entries), 1
        )
        return (
            is_significant and abs(math.log(rates[0] / rates[1])) >= config.min_log_odds
        )

    def segments(self, text, lexicon):
        words = reference_words(text)
        scores = [
            lexicon.get(word, lexicon.get(self.stem(word), lexicon[None]))
            for word in words
        ]
        return [
            (a, b, total / 1000)
            for a, b, total in best_segments(scores, 0, len(scores))
        ]

    def passages(self, text, lexicon):
        for start, end, total in self.segments(text, lexicon):
            expected = (
                self.density
                * len(reference_words(text))
                * math.exp(-self.decay * total)
            )
            if (p_value := -math.expm1(-expected)) <= self.training.max_p_value:
                yield start, end, p_value

    def evidence(self, text, lexicon):
        surprisal = -sum(
            math.log(p_value) for *_, p_value in self.passages(text, lexicon)
        )
        return [1, math.log1p(surprisal)]


def fit_logistic_regression(features, labels):
    """Fit by gradient descent, with weak L2 regularization towards the prior weights."""
    weights = prior = np.array([-3.0, 2.0])
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights = weights - (features.T @ errors + 0.1 * (weights - prior)) / len(
            labels
        )
    return weights
