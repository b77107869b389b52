"""Apply a user-supplied model to each post, with retries and per-row error isolation."""

from __future__ import annotations

import heapq
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from textpulse import schemas

SCORED = "scored"
FAILED = "failed"
SKIPPED = "skipped"

ANNOTATION = schemas.record(
    schemas.RESULT,
    outcome=schemas.STRING,
    attempts=schemas.INT,
    error=schemas.STRING,
    payload=schemas.STRING,
)

# A model takes a post's id and body. It returns ``score``, ``magnitude`` and optionally ``entity``, a list
# of mappings with the fields of ``schemas.ENTITY``. Its ``close`` method, if any, is called when the task ends.
Model = Callable[[str, str], Mapping[str, Any]]
# A post and the callable that scores it.
_Request = tuple[dict, Callable[[], Mapping[str, Any]]]

# Backpressure limit: a task stops reading new posts while its retry queue exceeds this size.
MAX_PENDING_BYTES = 64 << 20
_BYTES_PER_REQUEST = 1000


class PermanentError(Exception):
    """Raised by a model when a post fails with a non-retryable error."""


class UnsupportedPost(PermanentError):
    """Raised by a model for a post it does not support, such as one in another language."""


class PartialResponseError(Exception):
    """Raised by a model on partial failure. The retry calls ``resume`` to avoid paying for completed work twice."""

    def __init__(self, error: Exception, resume: Callable[[], Mapping[str, Any]]):
        super().__init__(f"{type(error).__name__}: {error}")
        self.resume = resume


@dataclass(frozen=True)
class RetryPolicy:
    """Allows up to ``attempts`` calls per post. The delay starts at ``pause`` seconds and scales by ``backoff``."""

    attempts: int = 40
    pause: float = 5.0
    backoff: float = 1.0
    max_pause: float = 300.0
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.monotonic

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.pause < 0 or self.backoff < 1:
            raise ValueError(
                "A retry policy needs attempts >= 1, pause >= 0 and backoff >= 1."
            )

    def pauses(self) -> Iterator[float]:
        """Yield the delay in seconds before each attempt."""
        yield 0.0
        delay = self.pause
        for _ in range(self.attempts - 1):
            yield delay
            delay = max(delay, min(delay * self.backoff, self.max_pause))


def annotate(
    docs: DataFrame,
    model_factory: Callable[[], Model],
    retry_policy: RetryPolicy = RetryPolicy(),
    max_concurrent_calls: int | None = None,
    calls_per_task: int = 1,
) -> DataFrame:
    """Return one ``ANNOTATION`` row per ``(id, body)``, with the remaining columns of ``docs`` appended.

    Unscored posts keep their body in ``payload``. A post awaiting a retry does not block other posts.

    Each task creates one model and calls it from ``calls_per_task`` threads; use more than one for an
    I/O-bound model. Every action on the result calls the model again, so materialize the result first.
    """
    if calls_per_task < 1 or (
        max_concurrent_calls is not None and max_concurrent_calls < 1
    ):
        raise ValueError("At least one call must be allowed at a time.")
    schema = schemas.record(ANNOTATION, docs.drop("body", *ANNOTATION.names).schema)
    if max_concurrent_calls is not None:
        calls_per_task = min(calls_per_task, max_concurrent_calls)
        docs = docs.repartition(max_concurrent_calls // calls_per_task)
    arrow_schema = to_arrow_schema(schema)

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            model = model_factory()
            if hasattr(model, "close"):
                stack.callback(model.close)
            map_fn = (
                stack.enter_context(ThreadPoolExecutor(calls_per_task)).map
                if calls_per_task > 1
                else map
            )
            request_batches = (
                [
                    (doc, partial(model, doc["id"], doc["body"]))
                    for doc in batch.to_pylist()
                ]
                for batch in batches
            )
            for rows in filter(
                None, _RetryQueue(retry_policy, map_fn).outcomes(request_batches)
            ):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return docs.mapInArrow(annotate_partition, schema)


class _RetryQueue:
    """Per-task priority queue of failed requests, ordered by retry time. A batch's failures are retried together."""

    def __init__(self, policy: RetryPolicy, map_fn: Callable):
        self._policy = policy
        self._pauses = list(policy.pauses())
        self._each = map_fn
        self._waiting: list[tuple[float, int, int, list[_Request]]] = []
        self._waiting_bytes = 0
        self._serial = count()

    def outcomes(self, batches: Iterable[list[_Request]]) -> Iterator[list[dict]]:
        """Yield results, running due retries between batches. Sleep only if the queue is full or the input ends."""
        for requests in batches:
            yield self._attempt(requests, 1)
            while self._waiting and (
                self._time_left() <= 0 or self._waiting_bytes > MAX_PENDING_BYTES
            ):
                yield self._retry()
        while self._waiting:
            yield self._retry()

    def _time_left(self) -> float:
        return self._waiting[0][0] - self._policy.clock()

    def _retry(self) -> list[dict]:
        if (delay := self._time_left()) > 0:
            self._policy.sleep(delay)
        _, _, attempt, requests = heapq.heappop(self._waiting)
        self._waiting_bytes -= _size(requests)
        return self._attempt(requests, attempt)

    def _attempt(self, requests: list[_Request], attempt: int) -> list[dict]:
        finished, failed = [], []
        for (doc, _), (row, retry_fn) in zip(
            requests, self._each(_execute_request, requests)
        ):
            if retry_fn is None or attempt == self._policy.attempts:
                finished.append({**doc, **row, "attempts": attempt})
            else:
                failed.append((doc, retry_fn))
        if failed:
            retry_at = self._policy.clock() + self._pauses[attempt]
            heapq.heappush(
                self._waiting, (retry_at, next(self._serial), attempt + 1, failed)
            )
            self._waiting_bytes += _size(failed)
        return finished


def _size(requests: list[_Request]) -> int:
    return sum(len(doc["body"] or "") + _BYTES_PER_REQUEST for doc, _ in requests)


def _execute_request(request: _Request) -> tuple[dict, Callable | None]:
    """Call the model once. Return the result row and a retry callable, which is None if the result is final."""
    doc, call_model = request
    try:
        return {
            **_validate_response(call_model()),
            "outcome": SCORED,
            "error": None,
            "payload": None,
        }, None
    except Exception as error:
        outcome = SKIPPED if isinstance(error, UnsupportedPost) else FAILED
        row = {
            "score": None,
            "magnitude": None,
            "entity": [],
            "outcome": outcome,
            "payload": doc["body"],
        }
        row["error"] = _to_valid_utf8(f"{type(error).__name__}: {error}")
        if isinstance(error, PermanentError):
            return row, None
        return row, (
            error.resume if isinstance(error, PartialResponseError) else call_model
        )


def _validate_response(response: Mapping[str, Any]) -> dict:
    """Coerce a response to the result schema. A malformed response raises here, failing only its own post."""

    def coerce_field(entity: Mapping[str, Any], field) -> float | str | None:
        value = entity.get(field.name)
        if value is None:
            return None
        return (
            float(value) if field.dataType == schemas.DOUBLE else _to_valid_utf8(value)
        )

    return {
        "score": float(response["score"]),
        "magnitude": float(response["magnitude"]),
        "entity": [
            {f.name: coerce_field(entity, f) for f in schemas.ENTITY}
            for entity in response.get("entity") or []
        ],
    }


def _to_valid_utf8(value: Any) -> str:
    return str(value).encode(errors="replace").decode()
