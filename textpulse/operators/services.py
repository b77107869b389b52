"""External services that expose document and entity sentiment as separate calls, each of which is billed and can fail."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Protocol

from textpulse.operators.annotate import PartialResponseError, PermanentError

Entities = Sequence[Mapping[str, Any]]


class Service(Protocol):
    """Interface for a user-supplied sentiment service. It must detect the language when ``language`` is None."""

    def document_sentiment(
        self, post_id: str, body: str, language: str | None
    ) -> Mapping[str, float]:
        """Return the document-level ``score`` and ``magnitude``."""

    def entity_sentiment(
        self, post_id: str, body: str, language: str | None
    ) -> Entities:
        """Return the entities in the text, each with the fields of ``schemas.ENTITY``."""


@dataclass(frozen=True)
class ServiceModel:
    """Service adapter for ``annotate``. Requests document sentiment, then entity sentiment if ``entities`` is set."""

    service: Service
    language: str | None
    entities: bool = True

    def __call__(self, post_id: str, body: str) -> dict[str, Any]:
        overall = self.service.document_sentiment(post_id, body, self.language)
        if not self.entities:
            return {**overall, "entity": []}
        return with_entities(
            overall, lambda: self.service.entity_sentiment(post_id, body, self.language)
        )

    def close(self) -> None:
        """Release the service's resources, if it supports closing."""
        if hasattr(self.service, "close"):
            self.service.close()


def with_entities(
    overall: Mapping[str, float], ask: Callable[[], Entities]
) -> dict[str, Any]:
    """Add the entities from ``ask`` to a document-level response. On failure, a retry repeats only the entity request."""
    try:
        return {**overall, "entity": ask()}
    except PermanentError:
        raise
    except Exception as error:
        raise PartialResponseError(
            error, partial(with_entities, overall, ask)
        ) from error
