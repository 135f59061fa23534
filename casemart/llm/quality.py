"""A document quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, so training reduces to a
fixed-size system of normal equations aggregated across partitions. Isotonic regression then maps ridge scores to
probabilities. To avoid label leakage, calibration uses leave-one-out scores, which have a closed form for ridge
regression.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import arrays
from casemart.llm.corpus import character_table, select_texts
from casemart.llm.totals import sum_over_partitions
from casemart.operators.skew import lookup_join
from casemart.sources.scratch import materialize_as_table

_CHARACTER_SHARES = {
    "upper_share": r"\p{Lu}",
    "other_letter_share": r"[\p{L}\p{M}]",
    "digit_share": r"\p{N}",
    "space_share": r"\s",
    "stop_share": r"[.,;:?。、]",
    "symbol_share": r"[\p{P}\p{S}]",
}
_STRUCTURE_STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "distinct_word_share",
    "top_word_share",
    "repeated_line_share",
    "finished_line_share",
    "compression_ratio",
)
STATISTICS = (*_CHARACTER_SHARES, *_STRUCTURE_STATISTICS)

_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 2048
_CALIBRATION_STEP = 0.001


@dataclass(frozen=True)
class FourierFeatures:
    """Maps ``STATISTICS`` to an intercept term and features whose dot products approximate a Gaussian kernel."""

    directions: np.ndarray
    phases: np.ndarray

    def blocks(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Split the batch into chunks and yield each chunk with its design matrix."""
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            cosines = np.cos(
                np.column_stack([chunk[name] for name in STATISTICS]) @ self.directions
                + self.phases
            )
            yield chunk, np.column_stack(
                [np.ones(len(chunk)), cosines * math.sqrt(2 / len(self.phases))]
            )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` for ``features``, with a monotonic calibration curve from ``knots`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``STATISTICS`` of its full ``text``. Null text is treated as empty."""
    char_classes = character_table(*_CHARACTER_SHARES.values())

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.split_text_batch(batch, _BATCH_BYTES):
                structure = np.array(
                    [
                        _compute_structure_statistics(text)
                        for text in chunk["text"].to_pylist()
                    ]
                )
                columns = [
                    chunk["doc_id"],
                    *_compute_character_shares(chunk["text"], char_classes).T,
                    *structure.T,
                ]
                yield pa.record_batch(columns, ["doc_id", *STATISTICS])

    return select_texts(docs).mapInArrow(
        compute_statistics,
        ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)]),
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    size: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all rows of ``statistics`` that have a label in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    ``size`` is the number of features, and ``bandwidth`` is in standard deviations of each statistic. Null labels
    are ignored and duplicate labels are averaged. With no labels every score is 0.5; with a single class every
    score equals that class.
    """
    targets = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    examples = materialize_as_table(
        lookup_join(statistics.select("doc_id", *STATISTICS), targets, ["doc_id"])
    )
    stddevs = np.array(
        examples.agg(*(F.stddev_pop(name) for name in STATISTICS)).fillna(0).first()
    )
    scales = bandwidth * np.where(stddevs > 1e-9, stddevs, 1)
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(len(STATISTICS), size)) / scales[:, None]
    features = FourierFeatures(directions, rng.uniform(0, 2 * math.pi, size))

    def accumulate_normal_equations(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk, design in features.blocks(batch):
            total += design.T @ np.column_stack([design, chunk["target"]])

    equations = sum_over_partitions(
        examples, (size + 1, size + 2), accumulate_normal_equations
    )
    # Use pinv: the LU factorisation used by inv can deadlock in OpenBLAS once the process has forked the JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(size + 1), hermitian=True
    )
    weights = inverse @ equations[:, -1]
    return QualityModel(
        features,
        weights,
        *isotonic_fit(_bin_leave_one_out_scores(examples, features, weights, inverse)),
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that its label is 1."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, design in model.features.blocks(batch):
                scores = np.interp(
                    design @ model.weights, model.knots, model.probabilities
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": scores.clip(0, 1)}
                )

    return statistics.select("doc_id", *STATISTICS).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def isotonic_fit(bins: list[tuple[float, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression with the pool adjacent violators algorithm (PAVA).

    Each bin is (score, row count, target sum). Returns the mean score and mean target of each pool.
    """
    pools = []
    for score, counts, target_sums in sorted(bins):
        pool = np.array([score * counts, target_sums, counts])
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, target_sums, counts = np.array(pools or [(0, 0.5, 1)]).T
    return score_sums / counts, target_sums / counts


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, float]]:
    """Aggregate all examples by leave-one-out score into at most 3,001 bins."""

    def compute_leave_one_out_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, design in features.blocks(batch):
                leverage = np.einsum("ij,ij->i", design @ inverse, design)
                scores = (design @ weights - leverage * chunk["target"].to_numpy()) / (
                    1 - leverage
                )
                binned = (
                    np.round(scores.clip(-1, 2) / _CALIBRATION_STEP) * _CALIBRATION_STEP
                )
                yield pa.record_batch({"score": binned, "target": chunk["target"]})

    scored = examples.mapInArrow(
        compute_leave_one_out_scores, "score double, target double"
    )
    return scored.groupBy("score").agg(F.count("*"), F.sum("target")).collect()


def _compute_character_shares(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    code_points, offsets = arrays.flatten_code_points(texts)
    lengths = np.diff(offsets)
    num_classes = len(_CHARACTER_SHARES) + 1
    counts = np.bincount(
        arrays.parent_indices(lengths) * num_classes + char_classes[code_points],
        minlength=len(texts) * num_classes,
    )
    return counts.reshape(-1, num_classes)[:, 1:] / np.maximum(lengths, 1)[:, None]


def _compute_structure_statistics(text: str) -> tuple[float, ...]:
    words = Counter(text.split())
    lines = Counter(filter(None, map(str.strip, text.splitlines())))
    word_count = words.total() or 1
    line_count = lines.total() or 1
    text_bytes = text.encode()
    return (
        math.log1p(words.total()),
        math.log1p(len(text) / word_count),
        math.log1p(words.total() / line_count),
        len(words) / word_count,
        (max(words.values(), default=1) - 1) / word_count,
        sum(len(line) * (count - 1) for line, count in lines.items())
        / (len(text) or 1),
        sum(count for line, count in lines.items() if line[-1] in '.?!"。')
        / line_count,
        min(len(zlib.compress(text_bytes, 1, wbits=-15)) / (len(text_bytes) or 1), 1),
    )
