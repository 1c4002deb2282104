"""Document quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks, and each chunk passes through a convolution, max pooling and a hidden
layer. The hidden activations are mean- and max-pooled across chunks to produce one probability, so both widespread
and localized low-quality content affect the score. The network is trained on a bounded sample, and scoring requires
no shuffle.

The filters are too narrow to detect repeated words, so they get an extra input channel, the repetition flag (see
``ECHO_BYTES`` and ``ECHO_REACH``): whether the byte n-gram at a position also occurred shortly before it.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from tripleloom.llm.texts import PAD_BYTE, text_bytes, iter_text_batches, append_columns
from tripleloom.sources.scratch import save

CHUNK_BYTES = 128
CHUNK_OVERLAP = 16
FILTER_WIDTH = 4
N_FILTERS = 32
N_HIDDEN = 16
ECHO_BYTES = 8
ECHO_REACH = 24

_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNKS_AT_ONCE = 32
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT_AND_STEP = 12
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.01


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return a matrix with one row per chunk, and the chunk count per text.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    padded = [text.ljust(CHUNK_BYTES, PAD_BYTE) for text in texts]
    sizes = np.array([len(text) for text in padded])
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    counts = -((CHUNK_OVERLAP - sizes) // stride)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    chunk_idx = np.arange(len(text_idx)) - (np.cumsum(counts) - counts)[text_idx]
    starts = (np.cumsum(sizes) - sizes)[text_idx] + np.minimum(
        chunk_idx * stride, sizes[text_idx] - CHUNK_BYTES
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        counts,
    )


def _build_filter_inputs(chunks: np.ndarray) -> list[np.ndarray]:
    """Return a (position, chunk) array for each byte of the filter window, followed by the repetition flags."""
    ngrams = np.ascontiguousarray(
        sliding_window_view(chunks, ECHO_BYTES, axis=1).view(f"u{ECHO_BYTES}")[..., 0].T
    )
    is_repeat = np.zeros((_POSITIONS, len(chunks)), bool)
    for lag in range(1, ECHO_REACH + 1):
        is_repeat[lag : len(ngrams)] |= ngrams[lag:] == ngrams[:-lag]
    columns = np.ascontiguousarray(chunks.T, np.intp)
    return [
        *(columns[offset : offset + _POSITIONS] for offset in range(FILTER_WIDTH)),
        is_repeat.astype(np.intp),
    ]


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. ``filters[i, b]`` is the contribution of value b at input i to each filter's response."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that scores every text 0.5."""
        filters = rng.normal(0, 0.1, (FILTER_WIDTH + 1, 256, N_FILTERS)).astype(
            np.float32
        )
        # Gradients flow only through a filter's argmax, so the repetition weights must start large enough to affect it.
        filters[-1] *= FILTER_WIDTH
        hidden = rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN))
        return cls(
            filters,
            hidden - hidden.mean(axis=0),
            np.zeros(N_HIDDEN),
            np.zeros(2 * N_HIDDEN),
            np.zeros(1),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, chunk, filter), in batches sized to fit the CPU cache."""
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            first_input, *other_inputs = _build_filter_inputs(
                chunks[start : start + _CHUNKS_AT_ONCE]
            )
            responses = self.filters[0].take(first_input, axis=0)
            for table, values in zip(self.filters[1:], other_inputs):
                responses += table.take(values, axis=0)
            yield responses

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, and the pooled features and probability per text."""
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        starts = np.cumsum(counts) - counts
        features = np.hstack(
            [
                np.add.reduceat(hidden, starts) / counts[:, None],
                np.maximum.reduceat(hidden, starts),
            ]
        )
        return (
            hidden,
            features,
            (1 + np.tanh((features @ self.output + self.output_bias) / 2)) / 2,
        )

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, counts = chunk_texts(texts)
        return self._combine(
            np.vstack([batch.max(axis=0) for batch in self._responses(chunks)]), counts
        )[-1]

    def gradients(
        self,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        noise: np.ndarray,
    ) -> list:
        """Return the gradient of the mean log loss over the texts with respect to each array in ``weights``.

        ``noise`` has shape (text, filter) and perturbs the pooled responses to prevent overfitting on small samples.
        """
        responses = np.concatenate(list(self._responses(chunks)), axis=1)
        pooled = responses.max(axis=0)
        max_idx = responses.argmax(axis=0)
        pooled = pooled + noise.repeat(counts, axis=0) * pooled.std(axis=0)
        hidden, features, probabilities = self._combine(pooled, counts)

        d_logits = (probabilities - labels) / len(labels)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        is_max = hidden == features[text_idx, N_HIDDEN:]
        n_maxima = np.add.reduceat(is_max, np.cumsum(counts) - counts)[text_idx]
        effective_weights = (
            self.output[:N_HIDDEN] / counts[text_idx, None]
            + self.output[N_HIDDEN:] * is_max / n_maxima
        )
        d_hidden = d_logits[text_idx, None] * effective_weights * (1 - hidden**2)

        # Max pooling backpropagates only to the window with each filter's highest response.
        d_filters = np.zeros(self.filters.shape)
        d_pooled = d_hidden @ self.hidden.T
        for table, values in zip(d_filters, _build_filter_inputs(chunks)):
            np.add.at(
                table,
                (np.take_along_axis(values.T, max_idx, axis=1), np.arange(N_FILTERS)),
                d_pooled,
            )
        return [
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ features,
            d_logits.sum(keepdims=True),
        ]


def _train(
    texts: Sequence[bytes], labels: np.ndarray, n_steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam and weight decay. Each step samples a mini-batch of texts and random chunks from each text."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    chunks = [chunk_texts([text])[0] for text in texts]
    first_moments, second_moments = (
        [np.zeros(weight.shape) for weight in network.weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1 if texts else 0):
        text_idx = rng.integers(len(texts), size=_TEXTS_PER_STEP)
        counts = np.minimum(
            [len(chunks[i]) for i in text_idx], _CHUNKS_PER_TEXT_AND_STEP
        )
        batch = np.vstack(
            [
                rng.choice(chunks[i], count, replace=False)
                for i, count in zip(text_idx, counts)
            ]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (n_steps + 1)))
        gradients = network.gradients(
            batch, counts, labels[text_idx], rng.normal(size=(len(text_idx), N_FILTERS))
        )
        for weight, gradient, first_moment, second_moment in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weight -= learning_rate * (update + _WEIGHT_DECAY * weight)
    return network


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 8000,
    max_bytes: int = 48 * 2**20,
    n_steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Fit a network to the (doc_id, text) rows that have a (doc_id, quality) label of 0 or 1.

    The training sample is the first ``max_docs`` labelled documents in hash order, limited so that their full texts
    fit in ``max_bytes``. Only this sample is collected to the driver. Null ids and other label values are ignored,
    multiple labels for a document are averaged, and null text is treated as empty. With no training examples, every
    score is 0.5.
    """
    rank_col = xxhash64(lit(seed), "doc_id").alias("rank")
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(rank_col)
        .limit(max_docs)
    )
    text_df = docs.select("doc_id", text_bytes()).where(length("text") <= max_bytes)
    sample = save(
        text_df.join(broadcast(sampled_labels), "doc_id").select(
            rank_col, "text", "label"
        )
    )

    sizes = sorted(
        sample.rows.groupBy("rank").agg(F.sum(length("text") + CHUNK_BYTES)).collect()
    )
    running_totals = itertools.accumulate(size for _, size in sizes)
    max_rank = max(
        (rank for (rank, _), total in zip(sizes, running_totals) if total <= max_bytes),
        default=None,
    )
    examples = sample.rows.where(col("rank") <= lit(max_rank)).toArrow()
    sample.discard()
    examples = examples.sort_by([("rank", "ascending"), ("text", "ascending")])
    return _train(
        examples["text"].to_pylist(), examples["label"].to_numpy(), n_steps, seed
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return (doc_id, score) for each (doc_id, text) row: the probability of label 1, computed from the full text.

    A null or empty text is scored as one chunk of padding. Identical texts get identical scores. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input yields empty output.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            yield append_columns(batch, score=np.round(network.score(texts), 9))

    return docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        score_partition, "doc_id bigint, score double"
    )
