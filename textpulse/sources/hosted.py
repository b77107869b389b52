"""HTTP client that wraps a hosted language service as a model for ``annotate``."""

from __future__ import annotations

import http.client
import json
import threading
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any
from urllib.parse import urlsplit

from textpulse.functions.entities import LINK_KEYS
from textpulse.operators.annotate import PermanentError, UnsupportedPost
from textpulse.operators.model_calls import UNSUPPORTED_LANGUAGE
from textpulse.operators.services import with_entities

# Sends a request with a timeout in seconds and returns the response status and body.
Transport = Callable[[urllib.request.Request, float], tuple[int, bytes]]

DOCUMENT_METHOD = "documents:analyzeSentiment"
ENTITY_METHOD = "documents:analyzeEntitySentiment"
RETRYABLE_CLIENT_ERRORS = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
)


class HttpTransport:
    """Default transport. Reuses one connection per thread and host, and honours the environment's proxy settings."""

    def __init__(self) -> None:
        self._connections: dict[tuple[int, str], http.client.HTTPConnection] = {}

    def __call__(
        self, request: urllib.request.Request, timeout: float
    ) -> tuple[int, bytes]:
        key = threading.get_ident(), request.host
        if key not in self._connections:
            self._connections[key] = _connect(request, timeout)
        connection = self._connections[key]
        try:
            connection.request(
                request.get_method(), request.selector, request.data, request.headers
            )
            response = connection.getresponse()
            return response.status, response.read()
        except Exception:
            self._connections.pop(key).close()
            raise

    def close(self) -> None:
        """Close all connections."""
        while self._connections:
            self._connections.popitem()[1].close()


def _connect(
    request: urllib.request.Request, timeout: float
) -> http.client.HTTPConnection:
    connection_cls = (
        http.client.HTTPSConnection
        if request.type == "https"
        else http.client.HTTPConnection
    )
    proxy = urllib.request.getproxies().get(request.type)
    if not proxy or urllib.request.proxy_bypass(request.host):
        return connection_cls(request.host, timeout=timeout)
    connection = connection_cls(urlsplit(proxy).netloc or proxy, timeout=timeout)
    connection.set_tunnel(request.host)
    return connection


@dataclass(frozen=True)
class HostedModel:
    """Model that requests document sentiment and then entity sentiment from a JSON API at ``endpoint``.

    The post fails if either call fails, but a retry repeats only the failed call. ``headers`` is called for every
    request, so it can refresh an auth token. If ``language`` is None, the service detects the language.
    """

    endpoint: str
    headers: Callable[[], Mapping[str, str]] = dict
    language: str | None = "en"
    entities: bool = True
    timeout: float = 120.0
    transport: Transport = field(default_factory=HttpTransport)

    def __call__(self, post_id: str, body: str) -> dict[str, Any]:
        sentiment = _parse_sentiment(
            self._ask(DOCUMENT_METHOD, body)["documentSentiment"]
        )
        if not self.entities:
            return {**sentiment, "entity": []}
        return with_entities(
            sentiment,
            lambda: [
                *map(_parse_entity, self._ask(ENTITY_METHOD, body).get("entities", []))
            ],
        )

    def close(self) -> None:
        """Release the transport's connections."""
        if hasattr(self.transport, "close"):
            self.transport.close()

    def _ask(self, method: str, body: str) -> dict[str, Any]:
        document = {"type": "PLAIN_TEXT", "content": body} | (
            {"language": self.language} if self.language else {}
        )
        request = urllib.request.Request(
            f"{self.endpoint.rstrip('/')}/{method}",
            data=json.dumps({"document": document, "encodingType": "UTF8"}).encode(),
            headers={"Content-Type": "application/json", **self.headers()},
        )
        status, content = self.transport(request, self.timeout)
        if status == HTTPStatus.OK:
            return json.loads(content)
        message = f"{method} answered {status}: {content.decode(errors='replace')}"
        if (
            status >= HTTPStatus.INTERNAL_SERVER_ERROR
            or status in RETRYABLE_CLIENT_ERRORS
        ):
            raise ConnectionError(message)
        raise (
            UnsupportedPost(message)
            if UNSUPPORTED_LANGUAGE in message
            else PermanentError(message)
        )


def _parse_sentiment(sentiment: Mapping[str, float]) -> dict[str, float]:
    """Extract score and magnitude, defaulting to 0.0 because the service omits zero values."""
    return {
        "score": sentiment.get("score", 0.0),
        "magnitude": sentiment.get("magnitude", 0.0),
    }


def _parse_entity(found: Mapping[str, Any]) -> dict[str, Any]:
    return {
        "name": found.get("name"),
        "salience": found.get("salience", 0.0),
        **_parse_sentiment(found.get("sentiment", {})),
        **{link: found.get("metadata", {}).get(key) for link, key in LINK_KEYS.items()},
    }
