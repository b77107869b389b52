"""A quality classifier using pooled random-indexing word vectors, a two-layer network and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from textpulse.llm.batches import list_array, make_text_udf
from textpulse.llm.corpus import sanitize_text
from textpulse.llm.network import FeedForwardNetwork
from textpulse.llm.random_indexing import POOLED_WIDTH, WordVectors
from textpulse.llm.training import (
    calibration_mask,
    fit_temperature,
    sample_labelled_docs,
    sigmoid,
)
from textpulse.operators.staging import repartition_if_small


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality from word features only. Null, empty and blank texts all get the same score."""

    vectors: WordVectors
    network: FeedForwardNetwork
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        units: int = 32,
        seed: int = 0,
    ) -> QualityModel:
        """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 is good, 0 is bad).

        Word vectors are learned from all documents without labels. The network is trained on at most ``max_examples``
        rows from ``sample_labelled_docs``, a fifth of which are held out to calibrate the temperature. Without labels,
        every score is 0.5.
        """
        vectors = WordVectors.learn(docs, seed=seed)
        pooling_udf = make_text_udf(
            lambda texts: list_array(vectors.pooled(texts), np.float32), "array<float>"
        )
        sample = sample_labelled_docs(docs, labels, max_examples, seed)
        examples = (
            sample.select("doc_id", "label", pooling_udf("text").alias("pooled"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            examples["pooled"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, POOLED_WIDTH)
        )
        targets = (examples["label"].to_numpy() > 0).astype(int)
        is_calibration = calibration_mask(len(examples))
        network = FeedForwardNetwork.fit(
            features[~is_calibration], targets[~is_calibration], units, seed
        )
        logits = network.logits(features[is_calibration])
        return cls(
            vectors,
            network,
            fit_temperature(
                np.column_stack([0 * logits, logits]), targets[is_calibration]
            ),
        )

    def score(self, column: str = "text") -> Column:
        """Return the probability that each text is high quality."""
        return make_text_udf(self._scores, "double")(sanitize_text(column))

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` scores at least ``threshold``."""
        return repartition_if_small(docs).filter(self.score() >= threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.network.logits(self.vectors.pooled(texts)) / self.temperature)
        )
