"""Shared classifier training utilities: bounded sampling of labelled texts, early stopping and calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from textpulse.llm.corpus import doc_id, sanitize_text
from textpulse.operators.joins import LookupTable
from textpulse.operators.staging import stage

# One in this many examples is held out from training for calibration.
CALIBRATE_ONE_IN = 5
TEMPERATURES = np.geomspace(1 / 4, 16, 97)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    seed: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``(doc_id, label, text)`` using a seeded hash of the id.

    Null ids and labels, ids with conflicting labels and labels without a document are dropped. Rows are deduplicated
    by id, keeping the maximum text. If ``balanced``, the sample is stratified to give each label roughly the same
    number of rows, or all of its rows if it has too few.
    """
    valid_labels = stage(
        labels.filter(col("label").isNotNull())
        .groupBy(doc_id())
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select(doc_id()).distinct(), "doc_id")
        .select(
            "doc_id", "label", (col("label") if balanced else lit(0)).alias("stratum")
        )
    )
    # Estimate each row's rank in its stratum as a uniform draw times the stratum size, which avoids sorting it.
    approx_rank = (xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5) * col("count")
    with_counts = LookupTable(
        stage(valid_labels.groupBy("stratum").count()), "stratum"
    ).join(valid_labels)
    candidates = with_counts.filter(approx_rank <= 2 * max_examples + 100)
    sampled_labels = (
        candidates.orderBy(approx_rank, "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    examples = docs.select(doc_id(), "text").join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max(sanitize_text()).alias("text"))


def calibration_mask(n_examples: int) -> np.ndarray:
    """Return a boolean mask of the examples held out for calibration."""
    return np.arange(1, n_examples + 1) % CALIBRATE_ONE_IN == 0


def train_until_converged(
    train_round: Callable[[], float], tolerance: float, patience: int = 3
) -> None:
    """Train until ``patience`` consecutive rounds fail to improve on the best loss by more than ``tolerance``."""
    best_loss, stalled_rounds = np.inf, 0
    while stalled_rounds < patience:
        loss = train_round()
        best_loss, stalled_rounds = (
            (loss, 0)
            if loss < best_loss - tolerance
            else (best_loss, stalled_rounds + 1)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out log loss (Guo et al., 2017), or 1 if there are no examples.

    Targets use add-one smoothing so that a few correctly classified examples do not make the model overconfident.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)
    return float(
        max(
            TEMPERATURES,
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )
