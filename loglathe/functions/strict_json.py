"""Scalar helpers for parsing payloads that must be strictly valid JSON.

Spark's JSON functions are too lenient for input validation: they ignore trailing text and
coerce numbers to strings. These helpers run over Arrow batches instead.
"""

import json
import re
from collections.abc import Iterator

EVENTS_TYPE = "struct<events: array<struct<headers: map<string,string>, body: string>>, problem: string>"
FIELDS_TYPE = (
    "struct<fields: array<struct<field: string, kind: string, text_value: string, number_value: double>>,"
    " problem: string>"
)

LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class InvalidPayloadError(ValueError):
    """Raised when a payload fails validation. The message is recorded as the rejection reason."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON number")


def _parse_json(payload: bytes | None) -> object:
    if payload is None:
        raise InvalidPayloadError("no payload")
    try:
        return json.loads(
            payload.decode(), parse_int=float, parse_constant=_reject_constant
        )
    except UnicodeDecodeError:
        raise InvalidPayloadError("invalid UTF-8") from None
    except ValueError:
        raise InvalidPayloadError("malformed JSON") from None
    except RecursionError:
        raise InvalidPayloadError("nested too deeply") from None


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else LONE_SURROGATE.sub("�", text)


def _parse_event(element: object) -> dict:
    if not isinstance(element, dict):
        raise InvalidPayloadError("event is not an object")
    body, headers = element.get("body"), element.get("headers")
    if not isinstance(body, str):
        raise InvalidPayloadError("event has no string body")
    headers = {} if headers is None else headers
    if not isinstance(headers, dict) or not all(
        isinstance(value, str) for value in headers.values()
    ):
        raise InvalidPayloadError("headers are not an object of strings")
    headers = {
        _sanitize_surrogates(name): _sanitize_surrogates(value)
        for name, value in headers.items()
    }
    return {"headers": headers, "body": _sanitize_surrogates(body)}


def event_array(payload: bytes | None) -> dict:
    """Parse a JSON array of ``{"headers", "body"}`` events, or return the reason the whole payload is rejected."""
    try:
        elements = _parse_json(payload)
        if not isinstance(elements, list):
            raise InvalidPayloadError("not an array")
        return {"events": [_parse_event(element) for element in elements]}
    except InvalidPayloadError as exc:
        return {"problem": str(exc)}


def _iter_leaf_fields(document: dict) -> Iterator[tuple]:
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, str):
            yield _sanitize_surrogates(path), "string", _sanitize_surrogates(
                value
            ), None
        elif isinstance(value, float):
            yield _sanitize_surrogates(path), "number", None, value
        elif isinstance(value, bool):
            yield _sanitize_surrogates(path), "boolean", (
                "true" if value else "false"
            ), None
        elif isinstance(value, dict):
            stack.extend((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack.extend((path, element) for element in value)


def object_fields(payload: bytes | None) -> dict:
    """Flatten a JSON object to its strings, numbers and booleans with dotted paths, or return the rejection reason."""
    try:
        document = _parse_json(payload)
        if not isinstance(document, dict):
            raise InvalidPayloadError("not an object")
        return {"fields": list(_iter_leaf_fields(document))}
    except InvalidPayloadError as exc:
        return {"problem": str(exc)}
