"""A fastText-style quality classifier based on averaged subword embeddings.

Words, word bigrams and within-word character n-grams are hashed to rows of an embedding table. A
document is represented by the mean of its embeddings and classified by a softmax layer. See Joulin
et al., "Bag of tricks for efficient text classification" (2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.llm import arrays
from siltbed.llm.cluster import (
    bounded_sample,
    column,
    distribute_package,
    to_utf8_bytes,
)
from siltbed.storage import unique_name

_CHAR_NGRAM_SIZES = range(3, 6)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTES_PER_BATCH = 1 << 18
_OUTPUT_LEARNING_RATE = 0.05
# Padding index for positions without an n-gram. Its embedding is never trained or counted.
_NO_FEATURE = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_examples`` limits the number of labelled documents used. Documents are not truncated.
    """

    max_examples: int = 4_000
    hash_bits: int = 18
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 2_000
    learning_rate: float = 0.5
    seed: int = 0


class _Example(NamedTuple):
    rows: np.ndarray
    counts: np.ndarray
    label: int


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> Self:
        """Train on the ``docs`` labelled 0 or 1 in ``labels``, using only their text.

        Null and other labels are ignored, and rows are deduplicated. With no training examples, the
        model scores every text 0.5.
        """
        distribute_package(docs.sparkSession)
        texts_df = docs.select(
            column(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
        )
        valid_labels_df = labels.select(
            column(id_col).alias("id"), column(label_col).cast("int")
        )
        valid_labels_df = (
            valid_labels_df.toDF("id", "label").where("label IN (0, 1)").distinct()
        )
        sampled_labels_df = bounded_sample(
            valid_labels_df.join(texts_df, "id", "left_semi"),
            F.struct("id", "label"),
            config.max_examples,
        )

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            examples = [
                _build_example(text, label, config.hash_bits)
                for batch in batches
                for text, label in zip(
                    batch["text"].to_pylist(), batch["label"].to_pylist()
                )
            ]
            params = _train_sgd(examples, config)
            yield pa.record_batch({"part": [param.tobytes() for param in params]})

        train_df = (
            texts_df.join(F.broadcast(sampled_labels_df), "id")
            .distinct()
            .repartition(1)
        )
        train_df = train_df.sortWithinPartitions("id", "label", "text")
        params = train_df.mapInArrow(train, "part BINARY").collect()
        if not params:
            return cls(*_train_sgd([], config))
        embeddings, weights, biases = (
            np.frombuffer(param, np.float32) for (param,) in params
        )
        n_dims = config.dimensions
        return cls(embeddings.reshape(-1, n_dims), weights.reshape(n_dims, 2), biases)

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability of label 1 as ``score_col``, replacing any column of that name.

        All rows are preserved. A null or empty text has no features and is scored by the biases
        alone.
        """
        distribute_package(docs.sparkSession)
        # Mean pooling and the output layer are both linear, so one margin per feature is enough.
        margins = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        bias = float(self.biases[1] - self.biases[0])
        hash_bits = len(margins).bit_length() - 1

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = [np.empty(0)]
            batch = pa.record_batch({"text": texts})
            for sub_batch in arrays.split_batches_by_bytes(
                [batch], "text", _BYTES_PER_BATCH
            ):
                margin_sum = n_features = 0
                for feature_ids, starts in _extract_features(
                    sub_batch["text"].to_pylist(), hash_bits
                ):
                    margin_sum += np.add.reduceat(
                        margins.take(feature_ids), starts, dtype=np.float64
                    )
                    n_features += np.add.reduceat(
                        feature_ids != _NO_FEATURE, starts, dtype=np.int32
                    )
                logits.append(bias + margin_sum / np.maximum(n_features, 1))
            return pa.array(0.5 + 0.5 * np.tanh(np.concatenate(logits) / 2))

        # Mark the UDF nondeterministic so a filter on the score does not evaluate it twice.
        score_udf = F.arrow_udf(predict_proba, "double").asNondeterministic()
        return docs.withColumn(score_col, score_udf(to_utf8_bytes(text_col)))

    def keep_good(
        self, docs: DataFrame, text_col: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving all columns."""
        score_col = unique_name("score")
        return (
            self.score(docs, text_col, score_col)
            .where(F.col(score_col) >= min_score)
            .drop(score_col)
        )


def _extract_features(
    texts: Sequence[bytes], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature ids of all texts and each text's start offset."""
    words, offsets = arrays.hash_words(
        *arrays.flatten_to_bytes(pa.array(texts, pa.binary()))
    )
    next_words = np.roll(words, -1)
    # All repeated-word bigrams share one feature, so word repetition generalizes to unseen words.
    bigrams = np.where(
        words == next_words,
        arrays.GOLDEN_GAMMA,
        words * arrays.GOLDEN_GAMMA + next_words,
    )
    bigrams[offsets[1:][np.diff(offsets) > 0] - 1] = _NO_FEATURE
    for hashes in (words, bigrams):
        feature_ids = (hashes >> np.uint64(64 - hash_bits)).astype(np.uint32)
        yield np.insert(feature_ids, offsets[:-1], _NO_FEATURE), offsets[
            :-1
        ] + np.arange(len(texts))

    padded_texts = [f" {text.decode(errors='replace')} " for text in texts]
    starts = arrays.lengths_to_offsets(np.array([len(text) for text in padded_texts]))
    joined_text = "".join(padded_texts).ljust(starts[-1] + _CHAR_NGRAM_SIZES.stop)
    code_points = np.maximum(
        np.frombuffer(joined_text.encode("utf-32-le"), "<u4"), ord(" ")
    )
    is_non_space = code_points > ord(" ")
    hashes = code_points[: starts[-1]] * _HASH_MULTIPLIER
    in_word = np.ones(starts[-1], bool)
    for ngram_size in range(2, _CHAR_NGRAM_SIZES.stop):
        hashes ^= code_points[ngram_size - 1 :][: len(hashes)]
        hashes *= _HASH_MULTIPLIER
        if ngram_size in _CHAR_NGRAM_SIZES:
            in_word &= is_non_space[ngram_size - 2 :][: len(hashes)]
            yield (hashes >> np.uint32(32 - hash_bits)) * in_word, starts[:-1]


def _build_example(text: bytes, label: int, hash_bits: int) -> _Example:
    feature_ids = np.concatenate(
        [feature_ids for feature_ids, _ in _extract_features([text], hash_bits)]
    )
    feature_ids, counts = np.unique(
        feature_ids[feature_ids != _NO_FEATURE], return_counts=True
    )
    return _Example(
        feature_ids, counts.astype(np.min_scalar_type(counts.max(initial=0))), label
    )


def _train_sgd(
    examples: Sequence[_Example], config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero.

    A plain gradient step barely changes a mean over thousands of embeddings. The embedding update
    is therefore divided by the sum of squared relative feature frequencies, so the means of long
    and short documents move at the same rate.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        "f4"
    )
    biases = np.zeros(2, np.float32)
    n_epochs = max(config.epochs, config.min_steps // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(n_epochs)])
    for step, example_idx in enumerate(order):
        feature_ids, counts, label = examples[example_idx]
        lr = config.learning_rate * (1 - step / len(order))
        freqs = counts.astype(np.float32) / np.float32(max(counts.sum(), 1))
        feature_embeddings = embeddings.take(feature_ids, axis=0)
        doc_embedding = freqs @ feature_embeddings
        logits = doc_embedding @ weights + biases
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        if len(feature_ids):
            feature_embeddings -= (
                freqs[:, None] @ (weights @ error * (lr / (freqs @ freqs)))[None]
            )
            embeddings[feature_ids] = feature_embeddings
        weights -= lr * _OUTPUT_LEARNING_RATE * np.outer(doc_embedding, error)
        biases -= lr * _OUTPUT_LEARNING_RATE * error
    return embeddings, weights, biases
