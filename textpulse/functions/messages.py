"""The wire format of a post: a UTF-8 JSON object with the keys id, title and selftext."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    create_map,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_filter,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from textpulse import schemas
from textpulse.functions import arrays

ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_ID = "missing_id"

KEEP_NULLS = {"ignoreNullFields": "false"}
_ENVELOPE_SCHEMA = schemas.record(items=ArrayType(schemas.POST), broken=schemas.STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Match JSON text up to the next number outside a string, then the number itself if it is a well-formed value.
_BEFORE_NUMBER_PATTERN = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}\]])"


def encode_payload() -> Column:
    """Serialize the current row's post as a binary JSON payload, keeping null fields."""
    return to_json(struct(*schemas.POST.names), KEEP_NULLS).cast("binary")


def message_attributes() -> Column:
    """Return a map of the post's non-null fields, so subscribers can filter without decoding the payload."""
    fields = create_map(
        *[part for name in schemas.POST.names for part in (lit(name), col(name))]
    )
    return map_filter(fields, lambda _, value: value.isNotNull())


def decode_payload(payload: Column) -> Column:
    """Decode a payload into ``(outcome, id, title, selftext)``. The post fields are null if it is rejected."""

    def with_outcome(post: Column) -> Column:
        has_id = post["id"].isNotNull()
        outcome = (
            when(has_id, ACCEPTED).when(post.isNull(), MALFORMED).otherwise(MISSING_ID)
        )
        return arrays.struct(
            outcome=outcome,
            **{name: when(has_id, post[name]) for name in schemas.POST.names},
        )

    return arrays.let(_parse_post(payload), with_outcome)


def _parse_post(payload: Column) -> Column:
    """Parse a payload, returning null unless it is exactly one JSON object. Invalid UTF-8 becomes U+FFFD.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the payload is
    wrapped in a three-element array between two sentinels containing its hash. A payload cannot forge
    the sentinels, and the parser reads both only if everything between them is valid JSON.

    The parser would also round numbers, so they are encoded as hash-tagged strings to preserve their source text.
    """
    checksum = xxhash64(payload).cast("string")
    tagged_number = concat(lit('$1"<'), checksum, lit(":$2:"), checksum, lit('>"'))
    content = regexp_replace(
        make_valid_utf8(payload.cast("string")),
        lit(_BEFORE_NUMBER_PATTERN + _NUMBER_PATTERN),
        tagged_number,
    )
    envelope = concat(
        lit('{"items":[{"id":'),
        checksum,
        lit("},"),
        content,
        lit(',{"id":'),
        checksum,
        lit("}]}"),
    )

    def extract_post(parsed: Column) -> Column:
        ids = parsed["items"]["id"]
        post = parsed["items"][1]
        sentinels_match = (
            (size(ids) == 3) & (get(ids, 0) == checksum) & (get(ids, 0) == get(ids, 2))
        )
        fields = {
            name: _restore_numbers(post[name], parsed["items"][0]["id"])
            for name in schemas.POST.names
        }
        return when(
            parsed["broken"].isNull() & sentinels_match & post.isNotNull(),
            arrays.struct(**fields),
        )

    return arrays.let(
        from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS), extract_post
    )


def _restore_numbers(value: Column, checksum: Column) -> Column:
    """Strip the checksum tags from a field to restore the source text of its numbers."""
    tag_pattern = concat(lit('"?<'), checksum, lit(":|:"), checksum, lit('>"?'))
    return when(
        contains(value, checksum), regexp_replace(value, tag_pattern, lit(""))
    ).otherwise(value)
