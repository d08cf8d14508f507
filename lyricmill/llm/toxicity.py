"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

The feature value of each n-gram present in a text is its log-count ratio between toxic and clean
texts. See Wang and Manning 2012, "Baselines and Bigrams".
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricmill.llm.blocks import (
    begins_run,
    get_bytes_and_offsets,
    lengths_to_offsets,
    releasing_memory,
    rebatch_by_size,
)
from lyricmill.llm.documents import select_document_texts, exclude_documents
from lyricmill.llm.exact_dedup import text_digest
from lyricmill.llm.packed_numbers import pack, unpack
from lyricmill.locations import Location
from lyricmill.models.quasi_newton import LbfgsOptimizer, dot
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.operators.vector_sums import sum_over_batches
from lyricmill.scratch import ScratchSpace
from lyricmill.session import get_task_slots
from lyricmill.sources.outputs import Output

THRESHOLD = 0.5

_HASH_BITS = 24
_SLICE_SIZE = 2**14
_LARGEST_COUNT = 2**16 - 1
_BLOCK_BYTES = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Added to each text's squared norm so that normalization does not inflate a few weak features.
_NORM_FLOOR = 25.0
_MAX_ITERATIONS = 400
# Training uses `_create_isotropic_optimizer` once texts plus non-zero features reach this count.
_MANY_VALUES = 2**22
# The bias applies to every text, so the loss has much higher curvature along it than along any
# weight. This value only affects convergence speed.
_BIAS_STEP_SIZE = 0.05

# A block is flushed once it reaches this many values. It is read in chunks that fit the CPU cache.
_BLOCK_VALUES = 2**19
_STRETCH_VALUES = 2**15

_FEATURE_BLOCK_SCHEMA = (
    "size bigint, toxic binary, norms binary, gaps binary, lengths binary, rows binary"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by the n-gram hash space of 2^24 values.

    Attributes:
        hashes: the selected n-gram hashes, ascending. `ratios` and `weights` are aligned with it.
    """

    ngram_sizes: list[int]
    hashes: list[int]
    ratios: list[float]
    weights: list[float]
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `score`, the probability that its full text is toxic.

        Null and empty texts have no features, so their score depends only on the bias. Identical
        texts get the same score. Rows with a null `doc_id` are ignored, rows with the same
        `doc_id` count as one document, and other columns are not read.
        """
        params = {"ratios": np.array(self.ratios), "weights": np.array(self.weights)}
        score_partition = partial(
            _score_blocks, bias=self.bias, **params, **self._ngrams()
        )
        return select_document_texts(documents).mapInArrow(
            score_partition, "doc_id bigint, score double"
        )

    def save(self, output: Output) -> None:
        """Publish the model as a single JSON file."""
        model_json = json.dumps(asdict(self))
        output.publish(
            lambda path: Location(output.spark, f"{path}/model.json").write_text(
                model_json
            )
        )

    @classmethod
    def load(cls, output: Output) -> ToxicityModel:
        """Load the latest model saved to `output`."""
        model_file = Location(output.spark, f"{output.current()}/model.json")
        return cls(**json.loads(model_file.read_text()))

    def _ngrams(self) -> dict:
        """Return the n-gram arguments for tasks. An array uses far less memory than a list."""
        return {
            "ngram_sizes": self.ngram_sizes,
            "hashes": np.array(self.hashes, np.int64),
        }


@dataclass(frozen=True)
class ToxicityTrainer:
    """Hyperparameters and training logic for a `ToxicityModel`.

    Both n-gram counting and the regression use all distinct labelled texts, and every n-gram
    that reaches `min_evidence` becomes a feature.

    Attributes:
        min_evidence: the minimum G statistic to select an n-gram. 10.83 is a p-value of 0.001.
        smoothing: the pseudocount added to each n-gram, split in proportion to the class sizes.
        penalty: the L2 regularization strength, relative to the summed logistic loss.
        max_fit_values: the maximum number of texts plus non-zero features to collect to the
            driver. Above this, the same optimization runs with aggregation on the executors.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    min_evidence: float = 10.83
    smoothing: float = 2.0
    penalty: float = 0.03
    max_fit_values: int = 4_000_000

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Other label values are ignored, and a document with both labels counts as toxic. If either
        class has no examples, the model predicts the smoothed toxic rate for every text, which is
        below 0.5 when there are no labels at all.

        Duplicates add no evidence, so examples are deduplicated by `text_digest` and label,
        keeping the smallest `doc_id`.
        """
        doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        doc_labels = broadcast_if_small(
            doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        examples = _deduplicate_examples(select_document_texts(documents), doc_labels)
        num_clean, num_toxic = examples.agg(
            *(F.count_if(F.col("toxic") == y) for y in (0, 1))
        ).first()
        bias = float(np.log((num_toxic + 0.5) / (num_clean + 1)))
        model = ToxicityModel(list(self.ngram_sizes), [], [], [], bias)
        if not (num_clean and num_toxic):
            return model
        selected = self._telling_ngrams(
            examples, np.array([[num_clean], [num_toxic]])
        ).sort_by("hashes")
        model = replace(model, **selected.to_pydict())
        return self._fit_weights(model, examples)

    def _telling_ngrams(self, examples: DataFrame, texts: np.ndarray) -> pa.Table:
        """Select n-grams by G statistic and return their hashes and log-count ratios.

        Each task counts texts per n-gram and label, and shuffles the counts as compressed slices.
        `texts` holds the total number of texts per label.
        """
        count_partition = partial(_count_ngrams, ngram_sizes=self.ngram_sizes)
        ratio_args = texts, self.smoothing, self.min_evidence

        def compute_ratios(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield _compute_log_count_ratios(key[0].as_py(), batches, *ratio_args)

        slices = examples.mapInArrow(
            count_partition, "first bigint, counts binary"
        ).groupBy("first")
        return slices.applyInArrow(
            compute_ratios, "hashes bigint, ratios double"
        ).toArrow()

    def _fit_weights(self, model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
        featurize = partial(
            _build_feature_blocks, ratios=np.array(model.ratios), **model._ngrams()
        )
        with ScratchSpace(examples.sparkSession, "features") as scratch:
            blocks = scratch.materialize(
                examples.mapInArrow(featurize, _FEATURE_BLOCK_SCHEMA)
            )
            num_values = blocks.agg(F.sum("size")).first()[0]
            if num_values > self.max_fit_values:
                return self._regress(
                    model, num_values, partial(_sum_on_executors, blocks)
                )
            local_blocks = blocks.toArrow()
            return self._regress(
                model,
                num_values,
                lambda summarize, given: summarize(local_blocks, given),
            )

    def _regress(
        self, model: ToxicityModel, values: int, aggregate: Callable[..., np.ndarray]
    ) -> ToxicityModel:
        """Minimize the L2-regularized loss. `aggregate` sums a function over all feature blocks."""
        num_features = len(model.hashes)
        ratios = np.append(model.ratios, 1.0)
        initial_params = np.append(np.zeros(num_features), model.bias)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            sums = aggregate(_slope_and_loss, params * ratios)
            delta = params - initial_params
            l2_gradient = self.penalty * delta
            return (
                sums[-1] + dot(l2_gradient, delta) / 2,
                sums[:-1] * ratios + l2_gradient,
            )

        initial_eval = objective(initial_params)
        if values >= _MANY_VALUES:
            optimizer = _create_isotropic_optimizer(initial_params, *initial_eval)
        else:
            curvature = (
                aggregate(_sum_feature_squares, num_features) * ratios**2 / 4 + 1
            )
            optimizer = LbfgsOptimizer(
                initial_params, lambda vector: vector / np.sqrt(curvature)
            )
        for iteration in range(_MAX_ITERATIONS):
            optimizer.observe(
                *(objective(optimizer.trial) if iteration else initial_eval)
            )
            # By strong convexity, this bounds the relative optimality gap by 0.001.
            if (
                dot(optimizer.gradient, optimizer.gradient)
                <= 2e-3 * self.penalty * optimizer.value
            ):
                break
        return replace(
            model,
            weights=optimizer.point[:-1].tolist(),
            bias=float(optimizer.point[-1]),
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, unchanged."""
    return exclude_documents(
        documents, model.score(documents).filter(F.col("score") >= threshold)
    )


def _create_isotropic_optimizer(
    start: np.ndarray, loss: float, gradient: np.ndarray
) -> LbfgsOptimizer:
    """Create an optimizer with uniform weight scaling, given the loss and gradient at `start`.

    In a large corpus, most texts are soon classified confidently and stop contributing curvature.
    The L2 penalty, which is the same for all weights, then dominates, so preconditioning by feature
    frequency only adds passes. The first step goes to the vertex of a parabola with minimum zero.
    """
    scales = np.append(np.ones(len(start) - 1), _BIAS_STEP_SIZE)
    scales *= 2 * loss / max(dot(gradient, scales * gradient), loss)
    return LbfgsOptimizer(start, lambda vector: vector * scales)


def _deduplicate_examples(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep the smallest `doc_id` per text and label, grouping by digest instead of full text."""
    grouped = texts.join(marks, "doc_id").groupBy(text_digest(F.col("text")), "toxic")
    deduplicated_labels = grouped.agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", "toxic"
    )
    return texts.join(broadcast_if_small(deduplicated_labels), "doc_id")


@releasing_memory
def _count_ngrams(
    batches: Iterator[pa.RecordBatch], ngram_sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * 2**_HASH_BITS, np.uint16)
    num_texts = 0
    for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        if num_texts + block.num_rows > _LARGEST_COUNT:
            yield from _compress_slices(counts)
            counts[:] = num_texts = 0
        rows, hashes = _distinct_ngrams(block["text"], ngram_sizes)
        np.add.at(counts, 2 * hashes + block["toxic"].to_numpy()[rows], np.uint16(1))
        num_texts += block.num_rows
    yield from _compress_slices(counts)


def _compress_slices(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for slice_index, slice_counts in enumerate(counts.reshape(-1, 2 * _SLICE_SIZE)):
        if slice_counts.any():
            compressed = pa.compress(slice_counts, "zstd", asbytes=True)
            yield pa.record_batch(
                {"first": [slice_index * _SLICE_SIZE], "counts": [compressed]}
            )


def _compute_log_count_ratios(
    first: int,
    batches: Iterator[pa.RecordBatch],
    texts: np.ndarray,
    smoothing: float,
    min_evidence: float,
) -> pa.RecordBatch:
    counts = np.zeros(2 * _SLICE_SIZE, np.int64)
    for batch in batches:
        for compressed in batch["counts"].to_pylist():
            counts += np.frombuffer(
                pa.decompress(compressed, 4 * _SLICE_SIZE, "zstd"), np.uint16
            )
    counts = counts.reshape(-1, 2).T.copy()
    selected = np.flatnonzero(_g_statistic(counts, texts) >= min_evidence)
    log_p_clean, log_p_toxic = np.log(
        counts[:, selected] / texts + smoothing / texts.sum()
    )
    return pa.record_batch(
        {"hashes": first + selected, "ratios": log_p_toxic - log_p_clean}
    )


def _score_blocks(
    batches: Iterator[pa.RecordBatch],
    ratios: np.ndarray,
    weights: np.ndarray,
    bias: float,
    **ngrams,
) -> Iterator[pa.RecordBatch]:
    for block, rows, features in _extract_features(batches, **ngrams):
        values = ratios[features]
        values /= _norms(rows, values, block.num_rows)[rows]
        margins = np.bincount(rows, values * weights[features], block.num_rows) + bias
        yield pa.record_batch({"doc_id": block["doc_id"], "score": _sigmoid(margins)})


@releasing_memory
def _build_feature_blocks(
    batches: Iterator[pa.RecordBatch], ratios: np.ndarray, **ngrams
) -> Iterator[pa.RecordBatch]:
    """Yield one `_FEATURE_BLOCK_SCHEMA` row per block of texts."""
    buffer, num_texts, num_nonzero = [], 0, 0
    for block, rows, features in _extract_features(batches, **ngrams):
        toxic = block["toxic"].to_numpy()
        norms = _norms(rows, ratios[features], block.num_rows)
        buffer.append(
            (
                toxic,
                norms,
                rows.astype(np.uint32) + num_texts,
                features.astype(np.uint32),
            )
        )
        num_texts = num_texts + block.num_rows
        num_nonzero = num_nonzero + len(features)
        if num_texts + num_nonzero >= _BLOCK_VALUES:
            yield _pack_by_feature(*map(np.concatenate, zip(*buffer)))
            buffer, num_texts, num_nonzero = [], 0, 0
    if buffer:
        yield _pack_by_feature(*map(np.concatenate, zip(*buffer)))


def _pack_by_feature(
    toxic: np.ndarray, norms: np.ndarray, rows: np.ndarray, feature_indices: np.ndarray
) -> pa.RecordBatch:
    """Pack a block by feature: delta-encoded feature indices, their row counts and row indices."""
    row_dtype = np.min_scalar_type(len(toxic) - 1)
    row_bits = 8 * row_dtype.itemsize
    pairs = feature_indices.astype(
        np.uint32 if _HASH_BITS + row_bits <= 32 else np.uint64
    )
    pairs <<= row_bits
    pairs |= rows
    pairs.sort()
    feature_indices = pairs >> row_bits
    run_starts = np.flatnonzero(begins_run(feature_indices))
    row = {
        "size": len(toxic) + len(pairs),
        "toxic": toxic.astype(float).tobytes(),
        "norms": norms.tobytes(),
        "gaps": pack(np.diff(feature_indices[run_starts], prepend=0).astype(np.int32)),
        "lengths": pack(np.diff(run_starts, append=len(pairs)).astype(np.int32)),
        "rows": pack(pairs.astype(row_dtype)),
    }
    return pa.RecordBatch.from_pylist([row])


class _FeatureBlock:
    """A decoded `_FEATURE_BLOCK_SCHEMA` row, grouped by feature so each weight is accessed once."""

    def __init__(self, row: dict):
        self.toxic = np.frombuffer(row["toxic"])
        self.norms = np.frombuffer(row["norms"])
        features = np.cumsum(unpack(row["gaps"], np.int32), dtype=np.intp)
        lengths = unpack(row["lengths"], np.int32)
        rows = unpack(row["rows"], np.min_scalar_type(len(self.toxic) - 1))
        offsets = lengths_to_offsets(lengths)
        chunk_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1], _STRETCH_VALUES)
        )
        self._stretches = [
            (
                features[lo:hi],
                lengths[lo:hi],
                offsets[lo:hi] - offsets[lo],
                rows[offsets[lo] : offsets[hi]],
            )
            for lo, hi in pairwise(np.unique([*chunk_starts, len(features)]))
        ]

    def sum_by_text(self, effects: np.ndarray) -> np.ndarray:
        """Return the sum of `effects` over each text's features."""
        sums = np.zeros(len(self.toxic))
        for features, lengths, _, rows in self._stretches:
            sums += np.bincount(
                rows, np.repeat(effects.take(features), lengths), len(sums)
            )
        return sums

    def add_by_feature(self, text_values: np.ndarray, sums: np.ndarray) -> None:
        """Add each text's value to the entries of `sums` for its features, in place."""
        for features, _, offsets, rows in self._stretches:
            np.add.at(sums, features, np.add.reduceat(text_values.take(rows), offsets))


def _sum_on_executors(
    blocks: DataFrame, summarize: Callable[..., np.ndarray], given: object
) -> np.ndarray:
    """Sum `summarize(batch, given)` over all batches on the executors.

    The broadcast of `given` is destroyed afterwards so broadcasts do not accumulate across
    iterations.
    """
    spark = blocks.sparkSession
    broadcast_arg = spark.sparkContext.broadcast(given)
    try:
        return sum_over_batches(
            blocks,
            get_task_slots(spark),
            lambda batch: summarize(batch, broadcast_arg.value),
        )
    finally:
        broadcast_arg.destroy()


def _sum_feature_squares(blocks: pa.RecordBatch | pa.Table, size: int) -> np.ndarray:
    """Return the sum of inverse squared text norms per n-gram, followed by the text count."""
    sums = np.zeros(size + 1)
    for block in map(_FeatureBlock, blocks.to_pylist()):
        block.add_by_feature(block.norms**-2, sums)
        sums[-1] += len(block.toxic)
    return sums


def _slope_and_loss(
    blocks: pa.RecordBatch | pa.Table, effects: np.ndarray
) -> np.ndarray:
    """Return the gradient of the logistic loss with respect to `effects`, followed by the loss.

    `effects` holds the weights multiplied by their ratios, followed by the bias.
    """
    sums = np.zeros(len(effects) + 1)
    for block in map(_FeatureBlock, blocks.to_pylist()):
        margins = block.sum_by_text(effects) / block.norms + effects[-1]
        residuals = _sigmoid(margins) - block.toxic
        block.add_by_feature(residuals / block.norms, sums)
        sums[-2:] += residuals.sum(), np.sum(
            np.logaddexp(0, margins) - block.toxic * margins
        )
    return sums


def _extract_features(
    batches: Iterator[pa.RecordBatch], ngram_sizes: list[int], hashes: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block of texts with its distinct (row index, index into `hashes`) pairs."""
    vocabulary = _HashBitset(hashes)
    for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        rows, matched_hashes = _distinct_ngrams(block["text"], ngram_sizes, vocabulary)
        yield block, rows, vocabulary.places(matched_hashes)


class _HashBitset:
    """A bitset over the full hash space, with constant-time membership and rank lookups."""

    def __init__(self, hashes: np.ndarray):
        self._words = np.zeros(2**_HASH_BITS // 32, np.uint32)
        np.bitwise_or.at(
            self._words, hashes >> 5, (1 << (31 - hashes % 32)).astype(np.uint32)
        )
        self._ends = np.cumsum(np.bitwise_count(self._words), dtype=np.int32)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each uint32 hash is in the set."""
        return self._bits_from(hashes).view(np.int32) < 0

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the rank of each uint32 hash: the number of smaller hashes in the set."""
        ranks = self._ends.take(hashes >> 5) - np.bitwise_count(self._bits_from(hashes))
        return ranks.astype(np.intp)

    def _bits_from(self, hashes: np.ndarray) -> np.ndarray:
        return self._words.take(hashes >> 5) << (hashes & 31)


def _distinct_ngrams(
    texts: pa.Array, ngram_sizes: list[int], vocabulary: _HashBitset | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, n-gram hash) pairs of the lowercased, space-padded texts.

    Args:
        vocabulary: if given, only hashes in this set are returned.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    concatenated = get_bytes_and_offsets(padded)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    # Each pair is packed into one integer, and narrower integers sort much faster.
    pair_dtype = np.uint32 if len(texts) <= 2 ** (32 - _HASH_BITS) else np.uint64
    row_keys = np.arange(len(texts), dtype=pair_dtype) << _HASH_BITS
    row_keys = np.repeat(row_keys, pc.utf8_length(padded).to_numpy())
    pairs = np.empty(0, pair_dtype)
    for start in range(0, len(code_points), 2 * _BLOCK_BYTES):
        chunk = slice(start, start + 2 * _BLOCK_BYTES + max(ngram_sizes) - 1)
        chunk_code_points = code_points[chunk]
        chunk_rows = row_keys[chunk]
        pair_arrays = [pairs]
        hash_state = np.zeros(len(chunk_code_points) + 1, np.uint32)
        for size in range(1, max(ngram_sizes) + 1):
            hash_state = hash_state[:-1]
            hash_state ^= hash_state >> 15
            hash_state ^= chunk_code_points[size - 1 :]
            hash_state *= _HASH_MULTIPLIER
            if size in ngram_sizes:
                hashes = hash_state >> (32 - _HASH_BITS)
                start_rows = chunk_rows[: len(hash_state)]
                is_same_row = start_rows == chunk_rows[size - 1 :]
                if vocabulary is None:
                    pair_arrays.append((start_rows | hashes)[is_same_row])
                else:
                    pair_arrays.append(
                        (start_rows | hashes).compress(
                            is_same_row & vocabulary.holds(hashes)
                        )
                    )
        pairs = np.concatenate(pair_arrays)
        pairs.sort()
        pairs = pairs.compress(begins_run(pairs))
    hashes = (pairs & (2**_HASH_BITS - 1)).astype(np.uint32, copy=False)
    return (pairs >> _HASH_BITS).astype(np.intp), hashes


def _g_statistic(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic between each n-gram's presence and the label (Dunning, 1993)."""
    statistic = 0
    for observed in (counts, texts - counts):
        expected = observed.sum(axis=0) * (texts / texts.sum())
        ratio = np.divide(
            observed, expected, out=np.ones(expected.shape), where=observed > 0
        )
        statistic += 2 * (observed * np.log(ratio)).sum(axis=0)
    return statistic


def _norms(rows: np.ndarray, ratios: np.ndarray, row_count: int) -> np.ndarray:
    return np.sqrt(np.bincount(rows, ratios**2, row_count) + _NORM_FLOOR)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
