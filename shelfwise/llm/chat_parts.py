"""Typed parts of a chat message and their token costs."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any, Protocol


class PartVisitor(Protocol):
    def visit_text(self, part: Text) -> None: ...

    def visit_image(self, part: Image) -> None: ...

    def visit_audio(self, part: Audio) -> None: ...

    def visit_document(self, part: Document) -> None: ...


@dataclass(frozen=True)
class Text:
    text: str | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None = None
    width: int | None = None
    height: int | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None = None
    seconds: float | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None = None
    pages: int | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def read_part(record: Mapping[str, Any] | None) -> Part:
    """Parse a part by ``type``. Unknown types become a document if ``uri`` is set, else text."""
    record = record or {}
    part_cls = _PART_TYPES.get(
        record.get("type"), Document if record.get("uri") else Text
    )
    return part_cls(*(record.get(field.name) for field in fields(part_cls)))


@dataclass(frozen=True)
class TokenCosts:
    """Calculates the number of tokens a model's encoders produce for an attachment.

    Images are downscaled to fit ``max_side`` and cost one token per patch. Missing or non-positive
    sizes default to ``max_side`` for images, ``default_seconds`` for audio and one page for
    documents.
    """

    patch_side: int = 28
    max_side: int = 1120
    per_second: float = 25.0
    default_seconds: float = 30.0
    per_page: int = 800

    def image(self, part: Image) -> int:
        sides = [
            int(_positive_or_default(side, self.max_side))
            for side in (part.width, part.height)
        ]
        longest = max(*sides, self.max_side)
        return math.prod(
            -(-side * self.max_side // (longest * self.patch_side)) for side in sides
        )

    def audio(self, part: Audio) -> int:
        return math.ceil(
            self.per_second * _positive_or_default(part.seconds, self.default_seconds)
        )

    def document(self, part: Document) -> int:
        return self.per_page * math.ceil(_positive_or_default(part.pages, 1))


def _positive_or_default(value: float | None, default: float) -> float:
    return float(value) if value is not None and 0 < value < math.inf else default
