"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and each run of non-letter ASCII characters is collapsed to one space.
Training counts the n-grams of all labelled documents on the executors. Only the aggregated counts,
at most one row per language and bucket, are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.texts import text_or_empty, iter_text_slices, utf8_bytes
from shelfspark.sources.folders import stored

UNDETERMINED = "und"
WINDOW_CHARACTERS = 128 * 1024
SPACE = 0x20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of 1 to `longest` characters into `2 ** bits` buckets."""

    longest: int = 3
    bits: int = 16

    @property
    def n_buckets(self) -> int:
        """The number of buckets, also used as the sentinel index for a missing n-gram."""
        return 2**self.bits

    def windows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index and n-gram buckets for each start position, in bounded windows.

        The bucket matrix has one row per n-gram length. N-grams never cross text boundaries.
        """
        for row_slice in iter_text_slices(texts, WINDOW_CHARACTERS):
            row_indices, code_points = _extract_code_points(texts[row_slice])
            n_chars = len(row_indices)
            row_indices = np.pad(
                row_indices + row_slice.start, (0, self.longest), constant_values=-1
            )
            code_points = np.pad(code_points, (0, self.longest))
            for start in range(0, n_chars, WINDOW_CHARACTERS):
                end = min(start + WINDOW_CHARACTERS, n_chars)
                hashes = np.ones(end - start, dtype=np.uint32)
                buckets = np.empty((self.longest, end - start), dtype=np.int64)
                for offset, bucket_row in enumerate(buckets):
                    shifted = slice(start + offset, end + offset)
                    hashes = (
                        hashes ^ (hashes >> 15) ^ code_points[shifted]
                    ) * HASH_MULTIPLIER
                    bucket_row[:] = hashes >> (32 - self.bits)
                    bucket_row[row_indices[shifted] != row_indices[start:end]] = (
                        self.n_buckets
                    )
                yield row_indices[start:end], buckets


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model: sorted languages, each with a log prior and bucket log probabilities.

    A text's gain is its mean log probability per n-gram minus that of a uniform distribution over
    the buckets. `usual_gains` holds the expected gain of an unseen text in each language.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher
    usual_gains: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, confidence and goodness of fit for each text."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        log_scores = np.tile(self.log_priors, (len(texts), 1))
        lengths = np.zeros(len(texts))
        for row_indices, buckets in self.hasher.windows(texts):
            # Sparse matrix product, with the counts in CSR form (row offsets and column indices).
            row_offsets = np.flatnonzero(np.diff(row_indices, prepend=-1))
            lengths[row_indices[row_offsets]] += np.diff(
                row_offsets, append=len(row_indices)
            )
            for lang_idx, log_probs in enumerate(self.log_probabilities):
                terms = log_probs.take(buckets).sum(axis=0)
                log_scores[row_indices[row_offsets], lang_idx] += np.add.reduceat(
                    terms, row_offsets, dtype=float
                )
        # Overlapping n-grams are highly correlated, so the unscaled posterior is nearly always 1.
        logits = log_scores - log_scores.max(axis=1, keepdims=True)
        confidence = 1 / np.exp(logits / np.sqrt(lengths)[:, None]).sum(axis=1)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        labels = np.array(self.languages, dtype=object)[log_scores.argmax(axis=1)]
        confidence, fit = np.where(
            has_letter, [confidence, self._fit(log_scores, lengths)], 0.0
        )
        return np.where(has_letter, labels, UNDETERMINED), confidence, fit

    def _fit(self, log_scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the ratio of each text's gain to the expected gain of its predicted language.

        If a language had too little training data to beat the uniform baseline, the ratio is 1.
        """
        lang_indices = log_scores.argmax(axis=1)
        n_ngrams = np.maximum(lengths[:, None] - np.arange(self.hasher.longest), 0).sum(
            axis=1
        )
        mean_log_probs = (
            log_scores.max(axis=1) - self.log_priors[lang_indices]
        ) / n_ngrams
        gains = mean_log_probs + np.log(self.hasher.n_buckets)
        expected_gains = self.usual_gains[lang_indices]
        return np.divide(
            gains,
            expected_gains,
            out=np.ones(len(lang_indices)),
            where=expected_gains > 0,
        )


def fit_language_model(
    documents: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`.

    `smoothing` is the fraction of each language's probability mass spread uniformly over all
    buckets, so an unseen n-gram penalises rare and common languages equally. To bound the model
    size, more than `max_languages` languages raises `ValueError`. Texts that are null or have no
    letters are skipped, duplicate rows are each counted, and other columns are ignored.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last bucket holds the document count.
        counts = defaultdict(lambda: np.zeros(hasher.n_buckets + 1, dtype=np.int64))
        for batch in batches:
            has_letter = pc.match_substring_regex(batch["text"], r"\pL")
            for lang in pc.unique(batch["lang"].filter(has_letter)).to_pylist():
                texts = batch["text"].filter(
                    pc.and_(has_letter, pc.equal(batch["lang"], lang))
                )
                counts[lang][-1] += len(texts)
                _check_language_count(len(counts), max_languages)
                for _, buckets in hasher.windows(texts):
                    counts[lang][:-1] += np.bincount(
                        buckets.ravel(), None, len(counts[lang])
                    )[:-1]
        for lang, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": [lang] * len(nonzero),
                    "bucket": nonzero,
                    "n": bucket_counts[nonzero],
                }
            )

    totals = (
        documents.filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), text_or_empty("text").alias("text"))
        .mapInArrow(count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    with stored(totals) as stored_totals:
        n_languages = stored_totals.filter(F.col("bucket") == hasher.n_buckets).count()
        _check_language_count(n_languages, max_languages)
        return _build_model_from_counts(stored_totals.toArrow(), hasher, smoothing)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, `lang_score` and `lang_fit`, using only the full `text`.

    `lang_score` (0 to 1) is the confidence relative to the other trained languages only.
    `lang_fit` measures how well the text matches the predicted language, regardless of length. It
    is about 1 for a typical text, and 0 or less if the model does no better than a uniform baseline.

    Texts that are null or have no letters get `und` with score and fit 0, as do all texts if the
    model is empty. Ties resolve to the first language in sorted order. All rows and other columns
    are preserved, identical texts get identical predictions, and empty input returns no rows.
    """
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages
    log_priors = model.log_priors
    hasher = model.hasher
    expected_gains = model.usual_gains

    @F.arrow_udf("lang string, score double, fit double")
    def predict_language(texts: pa.Array) -> pa.Array:
        executor_model = LanguageModel(
            languages, log_priors, broadcast_log_probs.value, hasher, expected_gains
        )
        labels, scores, fits = executor_model.identify(texts)
        fields = [pa.array(labels, pa.string()), scores, fits]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "fit"])

    predictions = documents.withColumn(
        "lang_pred", predict_language(text_or_empty("text"))
    )
    pred_col = F.col("lang_pred")
    return predictions.withColumns(
        {
            "lang_pred": pred_col["lang"],
            "lang_score": pred_col["score"],
            "lang_fit": pred_col["fit"],
        }
    )


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code point of each character, with one space around every word."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    decoded = utf8_bytes(padded)[0].tobytes().decode()
    code_points = np.frombuffer(decoded.encode("utf-32-le"), np.uint32)
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.asarray(pc.utf8_length(padded))
    )
    in_word = ((code_points >= ord("a")) & (code_points <= ord("z"))) | (
        code_points > 0x7F
    )
    keep_mask = np.append(
        True, in_word[1:] | in_word[:-1] | (row_indices[1:] != row_indices[:-1])
    )
    return row_indices[keep_mask], np.where(in_word, code_points, SPACE)[keep_mask]


def _check_language_count(n_languages: int, max_languages: int) -> None:
    if n_languages > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")


def _build_model_from_counts(
    table: pa.Table, hasher: NgramHasher, smoothing: float
) -> LanguageModel:
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    lang_indices = np.asarray(
        pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
    )
    counts = np.zeros((len(languages), hasher.n_buckets + 1))
    counts[lang_indices, np.asarray(table["bucket"])] = np.asarray(table["n"])
    ngram_counts = counts[:, :-1]
    n_documents = counts[:, -1]
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    log_probabilities = np.log(
        (1 - smoothing) * frequencies + smoothing / hasher.n_buckets
    )
    # Use leave-one-out frequencies to estimate the gain on unseen text.
    loo_frequencies = np.maximum(ngram_counts - 1, 0) / (
        ngram_counts.sum(axis=1, keepdims=True) - 1
    )
    gains = np.log((1 - smoothing) * loo_frequencies * hasher.n_buckets + smoothing)
    return LanguageModel(
        languages=tuple(languages),
        log_priors=np.log(n_documents / n_documents.sum()),
        log_probabilities=np.pad(log_probabilities, ((0, 0), (0, 1))).astype(
            np.float32
        ),
        hasher=hasher,
        usual_gains=(frequencies * gains).sum(axis=1),
    )
