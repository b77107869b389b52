"""Language identification with a linear softmax over averaged hashed subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from textpulse.llm.batches import (
    to_code_points,
    list_array,
    lengths_to_offsets,
    struct_array,
    make_text_udf,
)
from textpulse.llm.corpus import sanitize_text
from textpulse.llm.training import (
    calibration_mask,
    fit_temperature,
    sample_labelled_docs,
    log_softmax,
    train_until_converged,
)

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
DIMENSIONS = 16
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Training and calibration sample subword bags of these sizes, so that the model also handles short texts.
BAG_SIZES = (8, 24, 72, 216)
BAGS_PER_BATCH = 64
STEPS_PER_ROUND = 50
CALIBRATION_BAGS = 2000
EMBEDDING_RATE, OUTPUT_RATE = 2.0, 0.001


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts a text's language from character n-grams. ``temperatures`` has one value per size in ``BAG_SIZES``."""

    languages: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    temperatures: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 4000,
        precision: float = 0.99,
        tolerance: float = 2e-3,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on the rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a label and at least one letter.

        Stochastic gradient descent runs on a balanced sample of at most ``max_examples`` from ``sample_labelled_docs``
        until the loss improves by less than ``tolerance``. A fifth of the sample is held out to calibrate the scores
        and to select the lowest rejection threshold that achieves ``precision`` on the accepted texts.
        """
        valid_df = docs.filter(sanitize_text().rlike(r"\p{L}"))
        labels_df = valid_df.select("doc_id", col("lang").cast("string").alias("label"))
        sample_df = sample_labelled_docs(
            valid_df, labels_df, max_examples, seed, balanced=True
        )
        features = make_text_udf(
            _count_subwords, "buckets array<int>, counts array<int>"
        )("text").alias("counted")
        examples = (
            sample_df.select("label", "doc_id", features)
            .select("label", "doc_id", "counted.*")
            .toArrow()
        )
        examples = examples.sort_by([("label", "ascending"), ("doc_id", "ascending")])
        languages, classes = np.unique(
            examples["label"].to_numpy(), return_inverse=True
        )
        sampler = _BagSampler(examples, classes, np.random.default_rng(seed))
        held_out = calibration_mask(len(classes)) & (np.diff(classes, prepend=-1) == 0)
        embeddings, output = _run_gradient_descent(
            sampler,
            np.flatnonzero(sampler.filled & ~held_out),
            max(len(languages), 1),
            tolerance,
        )
        temperatures, threshold = _calibrate(
            sampler,
            np.flatnonzero(sampler.filled & held_out),
            embeddings,
            output,
            precision,
        )
        return cls(languages, embeddings, output, temperatures, threshold)

    def identify(self, column: str = "text") -> Column:
        """Return a struct of the top prediction ``best``, its probability ``score``, and the accepted ``language``.

        ``language`` is ``und`` if the score is below the threshold. For a null text, a text without letters or a model
        trained on no examples, both are ``und`` and the score is 0. Ties are broken by ascending language code.
        """
        return make_text_udf(
            self._identified, "best string, score double, language string"
        )(sanitize_text(column))

    def _identified(self, texts: pa.Array) -> pa.StructArray:
        sums = np.zeros((len(texts), DIMENSIONS))
        sizes = np.zeros(len(texts))
        for row, (buckets, counts) in enumerate(_extract_subwords(texts)):
            sums[row], sizes[row] = (
                counts.astype(np.float32) @ self.embeddings.take(buckets, axis=0),
                counts.sum(),
            )
        can_predict = (sizes > 0) & (len(self.languages) > 0)
        sizes = sizes.clip(min=1)
        temperatures = np.interp(np.log(sizes), np.log(BAG_SIZES), self.temperatures)
        log_probs = log_softmax(sums @ self.output / (sizes * temperatures)[:, None])
        best = np.append(self.languages, UNDETERMINED)[
            np.where(can_predict, log_probs.argmax(axis=1), -1)
        ]
        score = np.exp(log_probs.max(axis=1)) * can_predict
        return struct_array(
            best=best,
            score=score,
            language=np.where(score >= self.threshold, best, UNDETERMINED),
        )


def _extract_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and weights of each text's character n-grams, or empty arrays if it has no letters.

    Letters are lowercased, combining marks are kept, and any other character is a word boundary. N-grams may include
    a word's boundaries. Weights are the rounded square roots of the counts, so that a heavily repeated word does not
    dominate the text.
    """
    code_points, offsets = to_code_points(texts)
    alphabet = np.flatnonzero(np.bincount(code_points, minlength=1))
    case_map, is_letter = np.zeros((2, code_points.max(initial=0) + 1), np.uint32)
    for code_point, character in zip(alphabet, map(chr, alphabet)):
        is_letter[code_point] = character.isalpha()
        case_map[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else 0
        )
    letter_counts = np.diff(lengths_to_offsets(is_letter[code_points])[offsets])

    characters = np.append(
        np.insert(case_map[code_points], offsets[:-1], 0),
        np.zeros(MAX_SUBWORD_LENGTH, np.uint32),
    )
    length = len(characters) - MAX_SUBWORD_LENGTH
    hashes = np.ones(length, np.uint32)
    in_word = characters[:length] > 0
    ngrams = []
    for shift in range(MAX_SUBWORD_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ characters[shift : shift + length]
        ) * HASH_MULTIPLIER
        if shift == 1:
            in_word = in_word | (characters[1 : 1 + length] > 0)
        elif shift > 1:
            in_word = in_word & (characters[shift - 1 : shift - 1 + length] > 0)
        ngrams.append((hashes >> (32 - BUCKET_BITS), in_word))
    for (start, end), has_letters in zip(
        pairwise(offsets + np.arange(len(offsets))), letter_counts
    ):
        span = slice(start, end if has_letters else start)
        text_buckets = np.concatenate(
            [buckets[span][mask[span]] for buckets, mask in ngrams]
        )
        unique_buckets, counts = np.unique(text_buckets, return_counts=True)
        yield unique_buckets, np.sqrt(counts).round().astype(np.int32)


def _count_subwords(texts: pa.Array) -> pa.StructArray:
    buckets, counts = zip(*_extract_subwords(texts))
    return struct_array(
        buckets=list_array(buckets, np.int32), counts=list_array(counts, np.int32)
    )


class _BagSampler:
    """Samples bags of subwords from examples, in proportion to each subword's weight in the full text."""

    def __init__(
        self, examples: pa.Table, classes: np.ndarray, rng: np.random.Generator
    ):
        counts = examples["counts"].combine_chunks()
        self._buckets = examples["buckets"].combine_chunks().flatten().to_numpy()
        self._before = lengths_to_offsets(counts.flatten().to_numpy())
        self._text_starts = self._before[
            lengths_to_offsets(counts.value_lengths().to_numpy())
        ]
        self._classes = classes
        self.generator = rng
        self.filled = np.diff(self._text_starts) > 0

    def draw(
        self, indices: np.ndarray, number: int, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample ``number`` bags of ``size`` buckets from the examples at ``indices``, along with their classes."""
        sampled = self.generator.choice(indices, (number, 1))
        positions = self.generator.integers(
            self._text_starts[sampled], self._text_starts[sampled + 1], (number, size)
        )
        return (
            self._buckets[self._before.searchsorted(positions, "right") - 1],
            self._classes[sampled[:, 0]],
        )


def _run_gradient_descent(
    sampler: _BagSampler, indices: np.ndarray, num_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output weights. Embeddings start at zero, so unseen subwords favour no language."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = sampler.generator.normal(size=(DIMENSIONS, num_classes)).astype(np.float32)
    round_counter = count(1)

    def train_round() -> float:
        decay, losses = next(round_counter) ** -0.5, []
        for size in BAG_SIZES * STEPS_PER_ROUND:
            buckets, classes = sampler.draw(indices, BAGS_PER_BATCH, size)
            hidden = embeddings.take(buckets, axis=0).mean(axis=1)
            log_probs = log_softmax(hidden @ output)
            errors = np.exp(log_probs) - np.eye(num_classes, dtype=np.float32)[classes]
            np.subtract.at(
                embeddings,
                buckets,
                (decay * EMBEDDING_RATE / size * errors @ output.T)[:, None],
            )
            output[:] -= decay * OUTPUT_RATE * hidden.T @ errors
            losses.append(-log_probs[np.arange(BAGS_PER_BATCH), classes].mean())
        return float(np.mean(losses))

    if len(indices):
        train_until_converged(train_round, tolerance)
    return embeddings, output


def _calibrate(
    sampler: _BagSampler,
    indices: np.ndarray,
    embeddings: np.ndarray,
    output: np.ndarray,
    precision: float,
) -> tuple[np.ndarray, float]:
    """Fit a temperature per bag size and find the lowest threshold (at least 0.5) that achieves ``precision``."""
    if not len(indices):
        return np.ones(len(BAG_SIZES)), 0.5
    temperatures, scores, correct = [], [], []
    for size in BAG_SIZES:
        buckets, classes = sampler.draw(indices, CALIBRATION_BAGS, size)
        logits = embeddings.take(buckets, axis=0).mean(axis=1) @ output
        temperatures.append(fit_temperature(logits, classes))
        scores.extend(np.exp(log_softmax(logits / temperatures[-1]).max(axis=1)))
        correct.extend(logits.argmax(axis=1) == classes)
    ranking = np.argsort(scores)[::-1]
    meets_precision = np.cumsum(np.take(correct, ranking)) >= precision * np.arange(
        1, len(scores) + 1
    )
    return np.array(temperatures), max(
        0.5, float(np.take(scores, ranking)[meets_precision].min(initial=1.0))
    )
