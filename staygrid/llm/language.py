"""Language identification by multinomial naive Bayes over hashed character n-grams.

Feature hashing makes the model size independent of the corpus size, so the model is fitted on all
labelled texts in one pass and can always be broadcast. Each task converts a batch of texts into a
sparse n-gram count matrix and multiplies it by the model's log-probabilities. Texts are never
shuffled or truncated.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from staygrid.llm.arrays import lengths_to_offsets, chunk_slices
from staygrid.llm.columns import restore_columns, stash_columns

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
MAX_LANGUAGES = 512

_N_BUCKETS = 1 << BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 20

# Characters processed per window. Each text occupies at least two, so its index within the window
# and a bucket index can be packed into one 32-bit key.
_WINDOW_SIZE = 1 << (32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log-priors, and log P(bucket | language) with a row per language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on all rows with a non-null text and label, including duplicate rows.

    Buckets unseen in training do not affect the posterior. With no usable rows, the model has no
    languages. Raises ValueError if there are more than MAX_LANGUAGES distinct labels.
    """
    examples = docs.select(
        col(text_col).alias("text"), col(label_col).cast("string").alias("label")
    ).dropna()
    label_counts = dict(examples.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(label_counts))

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normaliser = _CharNormaliser()
        totals = np.zeros(len(languages) * _N_BUCKETS, np.int64)
        for batch in batches:
            labels = pc.index_in(
                batch["label"], pa.array(languages, pa.string())
            ).to_numpy()
            for rows, buckets, counts in _count_ngrams(batch["text"], normaliser):
                np.add.at(totals, labels[rows] * _N_BUCKETS + buckets, counts)
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})

    partial_counts = examples.mapInArrow(count_partition_ngrams, "cell long, n long")
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _N_BUCKETS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihood = np.zeros(counts.shape, np.float32)
    log_likelihood[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    n_docs = np.array([label_counts[language] for language in languages], float)
    return LanguageModel(languages, np.log(n_docs / n_docs.sum()), log_likelihood)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language (`lang_pred`), its `score` and a `familiarity` to every row.

    `score` is the posterior over the trained languages, so it is near 1 for almost any long text,
    even one in a script unseen in training. `familiarity` detects such out-of-distribution texts.
    It is the fraction of the text's n-grams that are common in the predicted language, divided by
    the same fraction in that language's training texts, capped at 1. An n-gram is common if its
    bucket has above-average probability.

    Predictions use the full text and no other column. Ties go to the language that sorts first.
    Null texts and texts without letters get "und" with both metrics 0, as does every text if the
    model has no languages. Existing columns with the three output names are overwritten. Duplicate
    rows get the same prediction. Empty input returns no rows.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.log_prior, model.log_likelihood)
    )
    output_cols = ["lang_pred", "score", "familiarity"]

    @arrow_udf("lang_pred string, score double, familiarity double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _LanguageScorer(*broadcast_model.value)
        for texts in batches:
            label_indices, *metrics = scorer.likeliest(texts)
            yield pa.StructArray.from_arrays(
                [labels.take(label_indices), *metrics], output_cols
            )

    # Mark the UDF nondeterministic so that filter pushdown does not score each text twice.
    predicted = stash_columns(docs, guess=predict.asNondeterministic()(text_col))
    return restore_columns(
        predicted, **{name: col("guess")[name] for name in output_cols}
    )


class _CharNormaliser:
    """Lowercases letters and combining marks and maps all else to 0, caching each code point."""

    _UNSEEN = np.uint32(0xFFFFFFFF)

    def __init__(self):
        self._codes = np.full(sys.maxunicode + 1, self._UNSEEN)

    def encode(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        codes = self._codes.take(code_points)
        if codes.max() < self._UNSEEN:
            return codes
        uncached = np.unique(code_points[codes == self._UNSEEN])
        characters = [chr(code_point) for code_point in uncached]
        letter_mask = pc.match_substring_regex(characters, r"[\pL\pM]").to_pylist()
        self._codes[uncached] = [
            ord(c.lower()[0]) * is_letter
            for c, is_letter in zip(characters, letter_mask)
        ]
        return self._codes.take(code_points)


class _LanguageScorer:
    """Applies a model to one task's batches of texts."""

    def __init__(self, log_prior: np.ndarray, log_likelihood: np.ndarray):
        self._alphabet = _CharNormaliser()
        self._log_prior = log_prior
        self._log_likelihood = log_likelihood
        # Exclude buckets unseen in training, which the model stores as 0.
        self._common = (log_likelihood > -np.log(_N_BUCKETS)) & (log_likelihood < 0)
        self._usual_share = np.array(
            [
                np.exp(row[is_common]).sum()
                for row, is_common in zip(log_likelihood, self._common)
            ]
        )

    def likeliest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language index, posterior and familiarity.

        An index equal to the number of languages means "und".
        """
        n_languages = len(self._log_prior)
        if not n_languages:
            return np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
        log_joint = np.tile(self._log_prior[:, None], len(texts))
        n_common = np.zeros_like(log_joint)
        n_grams = np.zeros(len(texts))
        for rows, buckets, counts in _count_ngrams(texts, self._alphabet):
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            n_grams[rows[row_starts]] += np.add.reduceat(counts, row_starts)
            for sums, weights in (
                (log_joint, self._log_likelihood),
                (n_common, self._common),
            ):
                terms = weights.take(buckets, axis=1) * counts
                sums[:, rows[row_starts]] += np.add.reduceat(terms, row_starts, axis=1)

        best_idx = log_joint.argmax(axis=0)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        expected_common = np.maximum(n_grams * self._usual_share[best_idx], 1)
        familiarity = np.minimum(
            n_common[best_idx, np.arange(len(texts))] / expected_common, 1
        )
        has_letters = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        return (
            np.where(has_letters, best_idx, n_languages),
            posterior * has_letters,
            familiarity * has_letters,
        )


def _count_ngrams(
    texts: pa.Array, normaliser: _CharNormaliser
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the sparse n-gram count matrix as (rows, buckets, counts) chunks ordered by row.

    Texts are concatenated and processed in fixed-size windows to keep memory low for any text
    length. Each text is preceded by enough padding that no n-gram contains letters from two texts.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    texts = texts.fill_null("")
    for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
        strings = texts[chunk].to_pylist()
        offsets = lengths_to_offsets([len(padding) + len(string) for string in strings])
        joined = padding.join(["", *strings, ""])
        for start in range(0, offsets[-1], _WINDOW_SIZE):
            stop = min(start + _WINDOW_SIZE, offsets[-1])
            first, last = np.searchsorted(offsets, [start, stop - 1], side="right") - 1
            lengths = np.diff(offsets[first : last + 2].clip(start, stop))
            row_bits = np.repeat(
                np.arange(len(lengths), dtype=np.uint32) << BUCKET_BITS, lengths
            )
            keys = (
                _hash_ngrams(normaliser.encode(joined[start : stop + len(padding)]))
                | row_bits
            )
            keys, counts = np.unique(keys, return_counts=True)
            # N-grams without a letter all hash to bucket 0, which is excluded.
            has_letters = keys & (_N_BUCKETS - 1) > 0
            keys = keys[has_letters].astype(np.int64)
            rows = chunk.start + first + (keys >> BUCKET_BITS)
            yield rows, keys & (_N_BUCKETS - 1), counts[has_letters]


def _hash_ngrams(codes: np.ndarray) -> np.ndarray:
    """Hash n-grams to buckets; row n - 1 holds the n-gram bucket for each start position."""
    length = len(codes) - MAX_NGRAM_LENGTH + 1
    buckets = np.empty((MAX_NGRAM_LENGTH, length), np.uint32)
    state = np.zeros(length, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        state = (
            (state ^ (state >> 15)) + codes[shift : shift + length]
        ) * _HASH_MULTIPLIER
        buckets[shift] = (state * np.uint32(2 * shift + 1)) >> (32 - BUCKET_BITS)
    return buckets
