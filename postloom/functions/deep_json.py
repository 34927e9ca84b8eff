"""Strict JSON decoding in Python, for documents of any depth and numbers of any length."""

import json
import re
import sys
from typing import Any

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_MAX_NUMBER_LENGTH = 300


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_finite_float(text: str) -> float:
    return max(-sys.float_info.max, min(float(text), sys.float_info.max))


def _parse_integer(text: str) -> int | float:
    return int(text) if len(text) <= _MAX_NUMBER_LENGTH else _parse_finite_float(text)


class DeepDecoder(json.JSONDecoder):
    """JSON decoder that raises ``ValueError`` only for invalid JSON and clamps numbers to the finite double range."""

    def __init__(self) -> None:
        super().__init__(
            parse_int=_parse_integer,
            parse_float=_parse_finite_float,
            parse_constant=_reject_constant,
        )

    def decode(self, text: str) -> Any:
        try:
            return super().decode(text)
        except RecursionError:
            return self.decode_without_recursion(text)

    def decode_without_recursion(self, text: str) -> Any:
        pos = 0

        def try_consume(token: str) -> bool:
            nonlocal pos
            pos = _WHITESPACE.match(text, pos).end()
            matched = text.startswith(token, pos)
            pos += matched
            return matched

        def parse_value() -> Any:
            nonlocal pos
            if try_consume("["):
                return []
            if try_consume("{"):
                return {}
            scalar, pos = self.raw_decode(text, pos)
            return scalar

        document = parse_value()
        stack = [document] if isinstance(document, list | dict) else []
        while stack:
            container = stack[-1]
            if try_consume("]" if isinstance(container, list) else "}"):
                stack.pop()
                continue
            if container and not try_consume(","):
                raise ValueError(f"Expected a comma at {pos}")
            if isinstance(container, list):
                container.append(child := parse_value())
            elif isinstance(key := parse_value(), str) and try_consume(":"):
                container[key] = child = parse_value()
            else:
                raise ValueError(f"Expected a key at {pos}")
            if isinstance(child, list | dict):
                stack.append(child)
        if _WHITESPACE.match(text, pos).end() < len(text):
            raise ValueError(f"Unexpected text at {pos}")
        return document


def prune_to_depth(value: Any, depth: int) -> Any:
    """Return a copy of the value, emptying lists and objects nested more than ``depth`` levels deep."""
    if isinstance(value, dict):
        return {
            key: prune_to_depth(child, depth - 1)
            for key, child in value.items()
            if depth
        }
    return (
        [prune_to_depth(child, depth - 1) for child in value if depth]
        if isinstance(value, list)
        else value
    )
