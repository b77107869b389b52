"""Bag-of-terms ridge regression, the model used by most of the ML jobs.

Weights are stored in a table with one row per term, so the vocabulary size is unbounded. The normal equations are
solved by a preconditioned conjugate gradient variant that needs one pass per iteration (Chronopoulos and Gear, 1989).

Examples are partitioned into blocks and terms into shards. In each iteration, every shard sends every block the values
for that block's terms and receives their products with the block's part of the normal matrix. Only two sums per label
are collected to the driver, and nothing is broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    transform,
    xxhash64,
)

from textpulse.learning.blocks import (
    CELLS,
    Blocks,
    as_list,
    cells,
    dealt,
    numbers,
    pack,
    passage,
    row_sums,
    shards_for,
    tasks_for,
)
from textpulse.operators.staging import SHUFFLE_CLEANUP_SETTINGS, BlockStage, cached
from textpulse.session import settings_applied

log = logging.getLogger(__name__)

_TERM_STATS_SCHEMA = (
    "block long, column long, term string, diagonal double, totals array<double>"
)
# A route maps indices in a shard's vocabulary (``places``) to indices in a block's vocabulary (``columns``).
_SHARD_SCHEMA = (
    "shard int, vocabulary array<string>, diagonal binary, state binary, "
    "routes array<struct<block: long, columns: binary, places: binary>>"
)
_MESSAGE_SCHEMA = "block long, shard int, columns binary, u binary"
_STATE_SCHEMA = (
    "shard int, state binary, residual array<double>, curvature array<double>"
)
# Each iteration is explicitly partitioned by ID, so adaptive replanning after each shuffle only costs time and memory.
# Rows assigned to a single partition stay there, regardless of Spark's size estimate.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
}
# (alpha, beta) per label: the step size and the coefficient of the previous search direction.
_StepCoefficients = Sequence[tuple[float, float]]


@dataclass(frozen=True)
class Solver:
    """Solver settings. ``penalty`` is the L2 penalty: it halves the weight of a term seen ``penalty`` times.

    Fitting stops when the relative residual falls to ``tolerance``, or with a warning after ``max_steps`` iterations.
    """

    penalty: float = 2.0
    tolerance: float = 0.03
    max_steps: int = 200


def bag_of_terms(
    terms: Column, strength_fn: Callable[[Column], Column] | None = None
) -> Column:
    """Build a row's ``terms`` from an array of terms. Each has strength ``strength_fn(index)``, or 1 by default."""
    return array(
        passage(
            terms, strength_fn and transform(terms, lambda _, index: strength_fn(index))
        )
    )


class TermRegression:
    """Models a label as the sum of strength times weight over a row's ``terms``, divided by its ``units``.

    ``units`` counts the items the label is averaged over, such as sentences or mentions, and is at least 1.
    ``weights`` has one row per ``term`` and one ``predicted_NAME`` column per label.
    """

    def __init__(self, weights: DataFrame):
        self.weights = weights

    @classmethod
    def fit(
        cls, df: DataFrame, solver: Solver = Solver(), **labels: Column
    ) -> TermRegression:
        """Fit one set of weights per label."""
        targets = array(
            *[coalesce(label.cast("double"), lit(0.0)) for label in labels.values()]
        )
        examples = pack(
            df.select("terms", "units", targets.alias("labels")), add_up_repeats=True
        )
        return cls(_solve(examples, list(labels), solver))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermRegression:
        """Load a saved model."""
        return cls(spark.read.parquet(f"{path}/weights"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.weights.write.parquet(f"{path}/weights")

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``predicted_NAME`` for each label. Each block fetches only the weights it needs."""
        blocks = pack(df)
        prediction_cols = self.weights.drop("term").columns

        def predict_block(block: pa.Table, term_weights: pa.Table) -> pa.Table:
            sizes, term_ids, strengths = cells(block)
            result = pa.Table.from_struct_array(block["rows"][0].values)
            for name in prediction_cols:
                weights = np.zeros(term_ids.max() + 1)
                weights[term_weights["column"].to_numpy()] = (
                    term_weights[name].fill_null(0).to_numpy()
                )
                # Fixed-point sums are order-independent, so rows with the same terms get identical predictions.
                totals = row_sums(
                    (strengths * weights[term_ids] * 1e10).astype(np.int64), sizes
                )
                result = result.append_column(
                    name, [totals / 1e10 / result["units"].to_numpy()]
                )
            return result

        num_tasks = shards_for(df.sparkSession, blocks.terms)
        block_terms = blocks.table.select(
            "block", posexplode("vocabulary").alias("column", "term")
        )
        block_weights = dealt(
            block_terms.join(self.weights.hint("merge"), "term").drop("term"),
            "block",
            num_tasks,
        )
        matrix = dealt(blocks.table.drop("vocabulary"), "block", num_tasks)
        schema = matrix.select(
            inline("rows"),
            *[lit(None).cast("double").alias(c) for c in prediction_cols],
        ).schema
        return (
            matrix.groupBy("block")
            .cogroup(block_weights.groupBy("block"))
            .applyInArrow(predict_block, schema)
        )


def _solve(examples: Blocks, labels: Sequence[str], solver: Solver) -> DataFrame:
    """Solve for the weights of every term. See ``_advance_state`` for the layout of a shard's ``state``."""
    spark = examples.table.sparkSession
    penalty = solver.penalty
    num_shards = shards_for(spark, examples.columns)
    by_shard = partial(dealt, number="shard", tasks=tasks_for(spark, examples.columns))
    by_block = partial(dealt, number="block", tasks=examples.tasks)
    stats = examples.table.mapInArrow(
        _compute_term_stats, _TERM_STATS_SCHEMA
    ).withColumn("shard", pmod(xxhash64("term"), lit(num_shards)))
    initial = (
        by_shard(stats)
        .groupBy("shard")
        .applyInArrow(lambda tbl: _init_shard_state(penalty, tbl), _SHARD_SCHEMA)
    )
    shards, _ = BlockStage().store(initial)

    def with_state(static_df: DataFrame, state: DataFrame) -> DataFrame:
        return static_df.join(
            by_shard(state.select("shard", "state")).hint("merge"), "shard"
        )

    state, state_store, moves = shards, BlockStage(), [(0.0, 0.0)] * len(labels)
    step_sizes = [_StepSizes(solver.tolerance) for _ in labels]
    sum_exprs = {
        f"sums_{n}": expr(f"array(sum(residual[{n}]), sum(curvature[{n}]))")
        for n in range(len(labels))
    }
    with (
        settings_applied(spark, _STATIC_PLAN_CONF),
        cached(
            by_block(
                examples.table.select("block", "rows.units", *CELLS)
            ).sortWithinPartitions("block")
        ) as matrix,
        cached(
            by_shard(shards.select("shard", "diagonal", "routes")).sortWithinPartitions(
                "shard"
            )
        ) as routes,
    ):
        matrix.count()
        routes.count()
        for _ in range(solver.max_steps):
            current_shards = with_state(routes, state)
            messages = current_shards.groupBy("shard").applyInArrow(
                lambda shard: _send(moves, shard), _MESSAGE_SCHEMA
            )
            cogrouped = matrix.groupBy("block").cogroup(
                by_block(messages).groupBy("block")
            )
            products = cogrouped.applyInArrow(
                _multiply, "block int, shard int, product binary"
            )
            cogrouped = current_shards.groupBy("shard").cogroup(
                by_shard(products).groupBy("shard")
            )
            next_state = cogrouped.applyInArrow(
                partial(_gather, moves, penalty), _STATE_SCHEMA
            )
            with settings_applied(spark, SHUFFLE_CLEANUP_SETTINGS):
                state, metrics = state_store.store(next_state, **sum_exprs)
            moves = [
                step.next(*metrics[name]) for step, name in zip(step_sizes, sum_exprs)
            ]
            if all(step.has_converged for step in step_sizes):
                break
        else:
            log.warning(
                "The regression for %s did not converge in %d steps",
                ", ".join(labels),
                solver.max_steps,
            )
    prediction_cols = [f"predicted_{name}" for name in labels]
    schema = ", ".join(["term string", *[f"{name} double" for name in prediction_cols]])
    solved = with_state(
        by_shard(shards.select("shard", "vocabulary", "diagonal")), state
    )
    return solved.groupBy("shard").applyInArrow(
        lambda shard: _extract_weights(moves, prediction_cols, shard), schema
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _compute_term_stats(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's per-term contributions to the diagonal and right-hand sides of the normal equations."""
    for block in _iter_rows(blocks):
        sizes, term_ids, strengths = cells(block)
        rows = block["rows"][0].values
        terms = block["vocabulary"][0].values
        labels = rows.field("labels").flatten().to_numpy().reshape(len(rows), -1).T
        totals = np.column_stack(
            [
                np.bincount(term_ids, strengths * np.repeat(label, sizes))
                for label in labels
            ]
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(terms)),
                "column": np.arange(len(terms)),
                "term": terms,
                "diagonal": np.bincount(
                    term_ids,
                    strengths**2 / np.repeat(rows.field("units").to_numpy(), sizes),
                ),
                "totals": pa.ListArray.from_arrays(
                    np.arange(0, totals.size + 1, len(labels)), totals.ravel()
                ),
            }
        )


def _init_shard_state(penalty: float, stats: pa.Table) -> pa.Table:
    """Build a shard's vocabulary, routes and initial state, with all weights set to 0."""
    stats = stats.sort_by([("block", "ascending"), ("column", "ascending")])
    terms = stats["term"].combine_chunks().dictionary_encode()
    term_indices = terms.indices.to_numpy()
    columns = stats["column"].to_numpy().astype(np.int32)
    blocks, starts = np.unique(stats["block"].to_numpy(), return_index=True)
    routes = [
        {
            "block": block,
            "columns": columns[start:end].tobytes(),
            "places": term_indices[start:end].tobytes(),
        }
        for block, start, end in zip(blocks, starts, [*starts[1:], None])
    ]
    totals = (
        stats["totals"].combine_chunks().flatten().to_numpy().reshape(len(stats), -1).T
    )
    r = np.array([np.bincount(term_indices, total) for total in totals])
    return pa.table(
        {
            "shard": stats["shard"][:1],
            "vocabulary": as_list(terms.dictionary),
            "diagonal": [
                (
                    np.bincount(term_indices, stats["diagonal"].to_numpy()) + penalty
                ).tobytes()
            ],
            "state": [np.array([r, *[np.zeros_like(r)] * 4]).tobytes()],
            "routes": [routes],
        }
    )


def _advance_state(
    shard: pa.Table | pa.RecordBatch, moves: _StepCoefficients
) -> tuple[np.ndarray, ...]:
    """Apply one conjugate gradient update to a ``state`` of ``(r, x, p, s, w)`` and return ``(r, x, p, s, u)``.

    ``x`` is the solution, ``r`` the residual, ``u`` the diagonally preconditioned residual, and ``p`` the search
    direction. ``w`` and ``s`` are the products of the normal matrix with ``u`` and ``p``. Each has one row per label.
    """
    diagonal = numbers(shard["diagonal"][0])
    r, x, p, s, w = numbers(shard["state"][0]).reshape(5, len(moves), -1)
    alpha, beta = np.array(moves).T[:, :, None]
    p, s = r / diagonal + beta * p, w + beta * s
    r, x = r - alpha * s, x + alpha * p
    return r, x, p, s, r / diagonal


def _send(moves: _StepCoefficients, shard: pa.Table) -> pa.Table:
    *_, u = _advance_state(shard, moves)
    blocks, columns, term_indices = shard["routes"][0].values.flatten()
    payloads = pa.array(
        [u.take(numbers(idx, np.int32), axis=1).tobytes() for idx in term_indices],
        columns.type,
    )
    shard_ids = pa.repeat(shard["shard"][0], len(payloads))
    return pa.table(
        {"block": blocks, "shard": shard_ids, "columns": columns, "u": payloads}
    )


def _multiply(block: pa.Table, sent: pa.Table) -> pa.Table:
    sizes, term_ids, strengths = cells(block)
    term_ids, units = term_ids.astype(np.intp), block["units"][0].values.to_numpy()
    columns = [numbers(payload, np.int32) for payload in sent["columns"]]
    received = np.hstack(
        [
            numbers(payload).reshape(-1, len(idx))
            for payload, idx in zip(sent["u"], columns)
        ]
    )
    u = np.empty_like(received)
    u[:, np.concatenate(columns)] = received
    means = [row_sums(strengths * values[term_ids], sizes) / units for values in u]
    product = np.array(
        [np.bincount(term_ids, strengths * np.repeat(mean, sizes)) for mean in means]
    )
    payloads = pa.array([product[:, idx].tobytes() for idx in columns], sent["u"].type)
    return sent.select(["block", "shard"]).append_column("product", payloads)


def _gather(
    moves: _StepCoefficients, penalty: float, shard: pa.Table, products: pa.Table
) -> pa.Table:
    r, x, p, s, u = _advance_state(shard, moves)
    payloads = dict(zip(products["block"].to_pylist(), products["product"]))
    w = penalty * u
    for route in shard["routes"][0].values:
        w[:, numbers(route["places"], np.int32)] += numbers(
            payloads[route["block"].as_py()]
        ).reshape(len(u), -1)
    state = np.array([r, x, p, s, w]).tobytes()
    dot_products = {
        "residual": [(r * u).sum(axis=1)],
        "curvature": [(w * u).sum(axis=1)],
    }
    return pa.table(
        {
            "shard": shard["shard"],
            "state": pa.array([state], shard["state"].type),
            **dot_products,
        }
    )


def _extract_weights(
    moves: _StepCoefficients, prediction_cols: Sequence[str], shard: pa.Table
) -> pa.Table:
    _, x, *_ = _advance_state(shard, moves)
    return pa.table(
        {"term": shard["vocabulary"][0].values, **dict(zip(prediction_cols, x))}
    )


class _StepSizes:
    """Tracks the conjugate gradient coefficients and convergence for one label."""

    def __init__(self, tolerance: float):
        self._tolerance = tolerance
        self._first = self._last = self._alpha = 0.0
        self.has_converged = False

    def next(
        self, residual: float | None, curvature: float | None
    ) -> tuple[float, float]:
        """Compute the next step size (alpha) and direction coefficient (beta) from ``r . u`` and ``w . u``."""
        if self.has_converged or not residual:
            self.has_converged = True
            return 0.0, 0.0
        beta = residual / self._last if self._last else 0.0
        self._alpha = residual / (
            curvature - beta * residual / self._alpha if beta else curvature
        )
        self._first, self._last = self._first or residual, residual
        self.has_converged = residual <= self._tolerance**2 * self._first
        return self._alpha, beta
