"""Language identification using multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every labeled document. The model is a matrix of log-probabilities (languages
by hash buckets) whose size is independent of the corpus size. It is broadcast, and each task multiplies it by
the sparse n-gram counts of a batch of texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from barlake.llm.texts import ALPHABET, code_points, iter_strings

UNDETERMINED = "und"

# Caps the broadcast matrix at 128 MB: 128 languages with the default buckets, or 256 with one hash bit fewer.
MAX_MODEL_CELLS = 2**25

# Long texts are hashed in chunks and counted in batches to bound per-task memory usage.
_CHUNK_CHARS = 2**16
_NGRAMS_PER_BATCH = 2**18

_PREDICTION_SCHEMA = (
    "struct<language: string, probability: double, familiarity: double>"
)

_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_IS_LETTER = np.strings.isalpha(ALPHABET)


@dataclass(frozen=True)
class NgramHasher:
    """Counts character n-grams of lengths 1 to ``longest`` in ``2 ** bits`` hash buckets."""

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def count(
        self, texts: Iterable[tuple[int, str]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield partial n-gram counts for (row, text) pairs as sparse (rows, buckets, counts) matrices to be summed."""
        cells, buffered_count = [], 0
        for row, text in texts:
            # 32-bit cell indices sort much faster; only rows in very large batches need 64 bits.
            row_offset = (
                np.uint32(row << self.bits)
                if row << self.bits < 2**32
                else np.int64(row << self.bits)
            )
            for buckets in self._hash(_normalize_code_points(text)):
                cells.append(buckets + row_offset)
                buffered_count += len(buckets)
                if buffered_count >= _NGRAMS_PER_BATCH:
                    yield self._tally(cells)
                    cells, buffered_count = [], 0
        if cells:
            yield self._tally(cells)

    def _hash(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(codes), _CHUNK_CHARS):
            chunk = codes[start : start + _CHUNK_CHARS + self.longest - 1]
            hashes = np.zeros_like(chunk)
            hashes_by_length = []
            for offset in range(min(self.longest, len(chunk))):
                hashes = (
                    hashes[: len(chunk) - offset] + chunk[offset:]
                ) * _GOLDEN_RATIO_32
                hashes_by_length.append(hashes[:_CHUNK_CHARS])
            yield np.concatenate(hashes_by_length) >> (32 - self.bits)

    def _tally(
        self, cells: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        unique_cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        return (
            unique_cells >> np.int64(self.bits),
            unique_cells & np.int64(self.buckets - 1),
            counts,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Log-priors and per-bucket log-probabilities for each language, in alphabetical order."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` of every document with a non-null ``lang``.

    Rows are not deduplicated. If there are no labeled documents, the model has no languages.
    """
    labeled_df = docs.filter(col("lang").isNotNull()).select("lang", "text")
    max_languages = MAX_MODEL_CELLS // hasher.buckets
    doc_counts = dict(
        sorted(labeled_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a hasher with fewer bits"
        )

    ngram_counts = _count_by_language(labeled_df, tuple(doc_counts), hasher)
    is_observed = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, is_observed] + smoothing
    # Buckets unseen in training contribute nothing to any language's score.
    log_probabilities = np.zeros(ngram_counts.shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(hasher, tuple(doc_counts), log_priors, log_probabilities)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Each row is classified independently.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["probability"]}
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Iterable[str] | None = None,
    min_familiarity: float = 0.4,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: any) with a score of at least ``min_score``.

    The score is normalized over the model's languages, so it is near 1 even for a long text in an unknown one.
    Therefore, at least a ``min_familiarity`` fraction of the n-grams must also be more likely under the predicted
    language than under a uniform distribution over the buckets. Null texts and texts without letters are dropped.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    allowed_languages = list(model.languages if languages is None else languages)
    is_confident = (prediction["probability"] >= min_score) & (
        prediction["familiarity"] >= min_familiarity
    )
    return docs.filter(prediction["language"].isin(allowed_languages) & is_confident)


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lowercase code points, collapsing ASCII non-letter runs to one space; empty if there are no letters."""
    codes = code_points(f" {text.lower()} ")
    is_letter = _IS_LETTER.take(codes, mode="clip")
    if not is_letter.any():
        return codes[:0]
    # Keep non-ASCII vowel signs and punctuation, which distinguish languages just as letters do.
    keep_mask = is_letter | (codes > 0x7F)
    return np.where(keep_mask, codes, np.uint32(0x20))[
        keep_mask | np.concatenate(([True], keep_mask[:-1]))
    ]


def _count_by_language(
    labeled_docs: DataFrame, languages: tuple[str, ...], hasher: NgramHasher
) -> np.ndarray:
    shape = (len(languages), hasher.buckets)
    row_by_language = {language: row for row, language in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            texts = zip(
                map(row_by_language.get, batch["lang"].to_pylist()),
                iter_strings(batch["text"]),
            )
            for rows, buckets, counts in hasher.count(texts):
                totals[rows, buckets] += counts
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals.ravel()[cells]})

    partial_counts_df = labeled_docs.mapInArrow(
        count_partition, "cell long, count long"
    )
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(shape)
    totals.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return totals


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(_PREDICTION_SCHEMA)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def identify_language(texts: pa.Array) -> pa.Array:
        return _predict_languages(texts, broadcast_model.value)

    return identify_language("text")


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    scores = np.tile(model.log_priors, (len(texts), 1))
    ngram_counts = np.zeros(len(texts))
    familiar_counts = np.zeros_like(scores)
    uniform_log_prob = -np.log(model.hasher.buckets)
    for rows, buckets, counts in model.hasher.count(enumerate(iter_strings(texts))):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        ngram_counts[rows[starts]] += np.add.reduceat(counts, starts)
        for language, log_probabilities in enumerate(model.log_probabilities):
            ngram_log_probs = log_probabilities[buckets]
            scores[rows[starts], language] += np.add.reduceat(
                ngram_log_probs * counts, starts
            )
            familiar_counts[rows[starts], language] += np.add.reduceat(
                counts * ((uniform_log_prob < ngram_log_probs) & (ngram_log_probs < 0)),
                starts,
            )
    best_indices = scores.argmax(axis=1)
    has_letters = ngram_counts > 0
    labels = np.where(
        has_letters, np.array(model.languages, dtype=object)[best_indices], UNDETERMINED
    )
    posterior = has_letters / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    familiarity = familiar_counts[np.arange(len(texts)), best_indices] / np.maximum(
        ngram_counts, 1
    )
    columns = [
        pa.array(labels, pa.string()),
        pa.array(posterior),
        pa.array(familiarity),
    ]
    return pa.StructArray.from_arrays(
        columns, ["language", "probability", "familiarity"]
    )
