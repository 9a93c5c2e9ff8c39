"""Language identification with support for multilingual documents.

Each word is modelled as drawn from one language, with a likelihood computed from its character n-grams.
Expectation-maximisation (EM) estimates each document's language proportions, and a language is selected only if it
improves the likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014). An additional background
component, uniform over all n-grams, accounts for words that match no trained language.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    to_list_array,
    map_batches,
    lengths_to_offsets,
    rebatch_by_text_bytes,
    get_text_array,
    with_text_columns,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
# Caps the size of the broadcast model at 128 MB.
MAX_LANGUAGES = 256

_BATCH_BYTES = 512 << 10
_SMOOTHING = 0.1
_EM_STEPS = 10
# Names and loan words occur in any language, so limit how much a single word can penalise a language.
_MIN_LOG_RATIO = -7.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    # Log-likelihood ratio against a uniform distribution, per language and n-gram bucket.
    log_ratios: np.ndarray


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text` per `lang`. Rows where either is null are skipped.

    Counts are pre-aggregated in each task before the shuffle, and only the model is collected to the driver.
    """
    labelled = labelled.select("lang", "text").dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    shape = (len(languages), 1 << BUCKET_BITS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            for language in batch["lang"].unique():
                words = _WordBatch(
                    get_text_array(batch).filter(pc.equal(batch["lang"], language))
                )
                for buckets in words.ngrams:
                    counts[languages.index(language.as_py())] += np.bincount(
                        buckets, minlength=shape[1]
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    totals = (
        map_batches(labelled, count_ngrams, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.full(shape, _SMOOTHING)
    counts.flat[totals[0].to_numpy()] += totals[1].to_numpy()
    log_ratios = np.log(counts / counts.mean(axis=1, keepdims=True)).astype(np.float32)
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_ratios)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `mixture` to `docs`, predicted from each row's full text only.

    `mixture` lists the selected languages with their shares of the letters, largest first; a null language
    represents words that match none. `lang_pred` is the trained language with the largest share. `score` is that
    share times the language's probability relative to the unselected ones, which is low for short, ambiguous texts.
    Each language after the first must raise the log-likelihood by `penalty` plus half the log of the word count.

    A text that is null or has no letters gets `und`, 0 and an empty mixture, as does every text if the model is empty.
    Ties go to the language that sorts first. No shuffle is required. All rows and other columns are preserved,
    except that columns named like the new ones are replaced. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
    return with_text_columns(
        docs,
        lambda texts: _predict(texts, broadcast_model.value, penalty),
        schema,
        _BATCH_BYTES,
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Return a code point lookup table mapping letters and combining marks to lower case, and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ],
        np.uint32,
    )


class _WordBatch:
    """A batch of texts as one stream of zero-terminated words, with the hashed n-grams ending at each position."""

    def __init__(self, texts: pa.StringArray):
        stream = _case_folding_table()[
            np.frombuffer(
                " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
            )
        ]
        in_word = stream != 0
        follows_letter = np.roll(in_word, 1)
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self.per_text = np.diff(
            np.searchsorted(np.flatnonzero(in_word & ~follows_letter), text_offsets)
        )
        stream = stream[in_word | follows_letter]
        self.edges = np.concatenate([[0], np.flatnonzero(stream == 0) + 1])
        self.ngrams, context = [], np.uint32(0)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (context + stream + np.uint32(length << 24)) * _HASH_MULTIPLIER
            self.ngrams.append((hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp))
            context = np.roll(hashes * (stream != 0), 1)

    def log_likelihoods(self, model: LanguageModel) -> np.ndarray:
        """Return log-likelihoods relative to each word's maximum: one row per language, then a background row."""
        scores = np.zeros((len(model.languages) + 1, len(self.edges) - 1), np.float32)
        for row, ratios in zip(scores, model.log_ratios):
            np.add.reduceat(
                sum(ratios.take(buckets) for buckets in self.ngrams),
                self.edges[:-1],
                out=row,
            )
        # The n-grams overlap, so every letter has been counted several times.
        return np.maximum(
            (scores - scores.max(axis=0)) / MAX_NGRAM_LENGTH, _MIN_LOG_RATIO
        )


def _sum_per_text(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(n_words)[:-1], axis=-1)


def _run_em(
    likelihoods: np.ndarray, n_words: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the mixture weights of all texts with EM, and return them with each text's log-likelihood."""

    def compute_mixture_likelihoods() -> np.ndarray:
        return np.einsum("cw,cw->w", likelihoods, np.repeat(weights, n_words, axis=1))

    for _ in range(_EM_STEPS):
        weights = (
            weights
            * _sum_per_text(likelihoods / compute_mixture_likelihoods(), n_words)
            / n_words.astype(np.float32)
        )
        weights = np.maximum(weights, 1e-12)
    return weights, _sum_per_text(np.log(compute_mixture_likelihoods()), n_words)


def _select_mixtures(
    likelihoods: np.ndarray,
    n_words: np.ndarray,
    lang_scores: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return each text's mixture weights: the best single component, or the top k while the penalised fit improves."""
    n_components = len(likelihoods)
    weights = np.eye(n_components, dtype=np.float32)[:, lang_scores.argmax(axis=0)]
    best_scores = lang_scores.max(axis=0)
    full_weights, _ = _run_em(likelihoods, n_words, np.ones_like(weights))
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    active = np.arange(len(n_words))
    for k in range(2, n_components + 1):
        top_k = ranking[:k, active]
        top_k_likelihoods = np.take_along_axis(
            likelihoods, np.repeat(top_k, n_words, axis=1), axis=0
        )
        trial_weights, scores = _run_em(
            top_k_likelihoods, n_words, full_weights[top_k, active]
        )
        scores = (
            scores + log_priors[top_k[0]] - (k - 1) * (penalty + np.log(n_words) / 2)
        )
        improved = scores > best_scores[active]
        if not improved.any():
            break
        likelihoods = likelihoods[:, np.repeat(improved, n_words)]
        n_words = n_words[improved]
        active = active[improved]
        best_scores[active], weights[:, active] = scores[improved], 0
        weights[top_k[:, improved], active] = trial_weights[:, improved]
    return weights


def _predict(
    texts: pa.StringArray, model: LanguageModel, penalty: float
) -> list[pa.Array]:
    n_langs = len(model.languages)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    words = _WordBatch(pc.if_else(has_letter, texts, ""))
    nonempty = np.flatnonzero(words.per_text)
    labels = np.full(len(texts), n_langs)
    score = np.zeros(len(texts))
    mixtures = np.zeros((len(texts), n_langs + 1))
    if n_langs and len(nonempty):
        n_words = words.per_text[nonempty]
        log_likelihoods = words.log_likelihoods(model)
        log_priors = np.append(model.log_priors, model.log_priors.min())
        likelihoods = np.exp(log_likelihoods)
        lang_scores = _sum_per_text(log_likelihoods, n_words) + log_priors[:, None]
        shares = _select_mixtures(
            likelihoods, n_words, lang_scores, log_priors, penalty
        )

        joint_probs = likelihoods * np.repeat(shares, n_words, axis=1)
        letter_counts = _sum_per_text(
            joint_probs * ((np.diff(words.edges) - 1) / joint_probs.sum(axis=0)),
            n_words,
        )
        shares = letter_counts / letter_counts.sum(axis=0)
        top = np.where(
            shares[:n_langs].any(axis=0),
            shares[:n_langs].argmax(axis=0),
            lang_scores[:n_langs].argmax(axis=0),
        )
        top_score = lang_scores[top, np.arange(len(top))]
        unselected_score = np.logaddexp.reduce(
            np.where(shares > 0, -np.inf, lang_scores), axis=0
        )
        labels[nonempty], mixtures[nonempty] = top, shares.T
        score[nonempty] = mixtures[nonempty, top] * np.exp(
            top_score - np.logaddexp(top_score, unselected_score)
        )

    ranking = np.argsort(-mixtures, axis=1, kind="stable")
    ranked = np.take_along_axis(mixtures, ranking, axis=1)
    names = pa.array([*model.languages, None], pa.string())
    entries = pa.StructArray.from_arrays(
        [names.take(ranking[ranked > 0]), ranked[ranked > 0]], ["lang", "share"]
    )
    return [
        names.take(labels).fill_null(UNDETERMINED),
        score,
        to_list_array(entries, lengths_to_offsets((ranked > 0).sum(axis=1))),
    ]
