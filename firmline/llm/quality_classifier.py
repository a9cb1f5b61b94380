"""Quality scoring with a weighted k-nearest-neighbour (k-NN) classifier over labelled documents.

Each text is represented as a term-frequency vector of hashed words, character-class trigrams and word recurrence
distances. Latent semantic analysis (LSA), fitted on the labelled examples, reduces its dimensionality. The example
vectors are broadcast, and each task computes exact cosine similarities to its documents in batches.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

MAX_EXAMPLES = 8192
DIMENSIONS = 64
NEIGHBOURS = 25
MIN_SCORE = 0.7

# Neighbours are weighted by cosine similarity raised to this power, so a few close ones outweigh many distant ones.
_SIMILARITY_EXPONENT = 8
_DOCUMENTS_PER_BLOCK = 256

# Byte classes: uppercase, digits, spaces, line breaks, punctuation and symbols. Other bytes count as letters (class 0).
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\v\f\r",
    b"!\"'(),-.:;?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)
_WORD_BUCKETS = 512
# The distance to a word's previous occurrence is binned by powers of two.
_DISTANCE_BIN_EDGES = 2 ** np.arange(12)
_NUM_DISTANCE_BINS = len(_DISTANCE_BIN_EDGES) + 1
_NUM_TERMS = _WORD_BUCKETS + _NUM_CLASSES**3 + _NUM_DISTANCE_BINS**2


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model: the LSA `projection`, and the training examples' unit-length `vectors` and `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the weighted fraction (0 to 1) of the text's nearest neighbours labelled 1, including ties at rank k.

        Null texts and texts with no words score 0. If no example is similar, or the model has none, the score is 0.5.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels, self.neighbours)
        )

        def score_texts(texts: pa.Array) -> pa.Array:
            model = NeighbourModel(*broadcast_model.value)
            scores = np.zeros(len(texts))
            for start in range(0, len(texts), _DOCUMENTS_PER_BLOCK):
                block = slice(start, start + _DOCUMENTS_PER_BLOCK)
                scores[block] = model.vote(texts[block].to_pylist())
            return pa.array(scores)

        return F.arrow_udf(score_texts, DoubleType())(text.cast("binary"))

    def vote(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Score a batch of UTF-8 texts by weighted k-NN voting."""
        term_vectors = np.array([compute_term_vector(text) for text in texts])
        scores = np.where(term_vectors.any(axis=1), 0.5, 0.0)
        if len(self.labels):
            similarities = (
                _normalize_rows(term_vectors @ self.projection) @ self.vectors.T
            )
            kth_idx = max(len(self.labels) - self.neighbours, 0)
            # The tolerance prevents floating-point error from breaking ties between examples.
            min_similarity = np.maximum(
                np.partition(similarities, kth_idx, axis=1)[:, [kth_idx]] - 1e-9, 1e-9
            )
            doc_idx, example_idx = np.nonzero(similarities >= min_similarity)
            weights = similarities[doc_idx, example_idx] ** _SIMILARITY_EXPONENT
            total_weight = np.bincount(doc_idx, weights, len(texts))
            positive_weight = np.bincount(
                doc_idx, weights * self.labels[example_idx], len(texts)
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return scores.round(9)


def fit_neighbour_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> NeighbourModel:
    """Fit a k-NN model on the documents that have a `quality` of 0 or 1 in `labels`.

    Samples at most `max_examples` by id hash, which bounds the data collected to the driver (4 kB per example) and
    the broadcast size (0.5 kB per example). Documents are deduplicated, and conflicting labels resolve to 0. Null
    labels, labels with no matching document and texts with no words are excluded.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    doc_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    terms = F.arrow_udf(_pack_term_vectors, BinaryType())(F.col("text").cast("binary"))
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("terms", terms)
    )
    examples = (
        examples.groupBy("doc_id", "quality")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )

    term_matrix = np.frombuffer(
        b"".join(examples["terms"].to_pylist()), np.float32
    ).reshape(-1, _NUM_TERMS)
    has_words = term_matrix.any(axis=1)
    term_matrix = term_matrix[has_words]
    projection = _fit_latent_projection(term_matrix, dimensions)
    example_labels = examples["quality"].to_numpy()[has_words]
    return NeighbourModel(
        projection,
        _normalize_rows(term_matrix @ projection),
        example_labels,
        neighbours,
    )


def classify_quality(
    documents: DataFrame, model: NeighbourModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the `score` and `predicted` columns. `predicted` is 1 if the score is at least `min_score`."""
    scored = documents.withColumn(
        "score", model.score(documents.sparkSession, F.col("text"))
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: NeighbourModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged. Requires no shuffle."""
    return documents.filter(
        model.score(documents.sparkSession, F.col("text")) >= min_score
    )


def compute_term_vector(text: bytes | None) -> np.ndarray:
    """Return the square roots of the term frequencies over the full text.

    Each feature group has unit L2 norm. A text with no words yields the zero vector.
    """
    word_hashes = np.fromiter(map(zlib.crc32, (text or b"").split()), np.int64)
    if not len(word_hashes):
        return np.zeros(_NUM_TERMS, np.float32)
    classes = np.frombuffer(
        (b" " + text + b" ").translate(_BYTE_TO_CLASS), np.uint8
    ).astype(np.uint16)
    order = np.argsort(word_hashes, kind="stable")
    recurrence_distances = np.zeros(len(word_hashes) + 1, np.int64)
    recurrence_distances[order[1:] + 1] = np.diff(order) * (
        np.diff(word_hashes[order]) == 0
    )
    distance_bins = np.searchsorted(
        _DISTANCE_BIN_EDGES, recurrence_distances, side="right"
    )
    histograms = (
        np.bincount(word_hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS),
        np.bincount(
            (classes[:-2] * _NUM_CLASSES + classes[1:-1]) * _NUM_CLASSES + classes[2:],
            minlength=_NUM_CLASSES**3,
        ),
        np.bincount(
            distance_bins[:-1] * _NUM_DISTANCE_BINS + distance_bins[1:],
            minlength=_NUM_DISTANCE_BINS**2,
        ),
    )
    return np.sqrt(
        np.concatenate([counts / counts.sum() for counts in histograms]),
        dtype=np.float32,
    )


def _pack_term_vectors(texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_term_vector(text.as_py()).tobytes() for text in texts], pa.binary()
    )


def _fit_latent_projection(term_matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a single matrix that applies IDF weighting, then projects onto the top right singular vectors."""
    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
    )
    tfidf = _normalize_rows(term_matrix * idf)
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, ::-1]
    return idf[:, None] * components[:, : min(dimensions, len(term_matrix))]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
