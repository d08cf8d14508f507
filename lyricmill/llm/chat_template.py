"""Chat template serialization: turn markers, reversible escaping and typed content parts."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, fields
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


@dataclass(frozen=True)
class Text:
    """A plain text content part."""

    text: str | None


@dataclass(frozen=True)
class Image:
    """An image attachment with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None


@dataclass(frozen=True)
class Audio:
    """An audio attachment with its duration."""

    uri: str | None
    seconds: float | None


@dataclass(frozen=True)
class Document:
    """A document attachment with its page count."""

    uri: str | None
    pages: int | None


Part = Text | Image | Audio | Document

_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_part(values: dict | None) -> Part:
    """Parse a struct by its `type`, defaulting to `Document` if it has a `uri`, else `Text`."""
    values = values or {}
    part_cls = _PART_TYPES.get(
        values.get("type"), Document if values.get("uri") else Text
    )
    return part_cls(*(values.get(part_field.name) for part_field in fields(part_cls)))


def escape(text: str) -> str:
    r"""Escape special tokens by inserting a backslash into every `<|`, `<\|`, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted text."""
    for turn in formatted_text.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(TURN_END).partition("\n")
        yield unquote(role), unescape(content)


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for the roles included in the loss mask and the token cost of attachments.

    Attributes:
        unsized_tokens: Fallback token count for an attachment whose size is missing or not a
            positive number.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unsized_tokens: int = 256


@dataclass
class Transcript:
    """A visitor that serializes turns and their parts, in order, into a single string.

    Attachments are rendered as placeholders such as `<|image|>`. Offsets are in code points.

    Attributes:
        loss_spans: The `start` and `end` offsets of each text span from one of the `loss_roles`.
            Turn markers and placeholders are excluded.
        attachments: The `offset`, `type`, `uri` and expanded `tokens` count of each placeholder.
    """

    template: ChatTemplate
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _pieces: list[str] = field(default_factory=list)
    _spoken: list[str] = field(default_factory=list)
    _length: int = 0
    _is_learnt: bool = False

    @property
    def text(self) -> str:
        """The formatted text of all turns added so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append one turn."""
        self._is_learnt = role in self.template.loss_roles
        self._write(f"{TURN_START}{quote(role)}\n")
        for part in parts:
            self._visit(part)
        self._write_spoken()
        self._write(TURN_END)

    def _visit(self, part: Part) -> None:
        match part:
            case Text(text):
                self._spoken.append(text or "")
            case Image(uri, width, height):
                patch_size = self.template.patch_pixels
                self._attach(
                    "image",
                    uri,
                    _units(width, per=patch_size) * _units(height, per=patch_size),
                )
            case Audio(uri, seconds):
                self._attach(
                    "audio", uri, _units(seconds, times=self.template.tokens_per_second)
                )
            case Document(uri, pages):
                self._attach(
                    "document", uri, _units(pages, times=self.template.tokens_per_page)
                )

    def _attach(self, part_type: str, uri: str | None, tokens: int) -> None:
        self._write_spoken()
        tokens = tokens or self.template.unsized_tokens
        attachment = {
            "offset": self._length,
            "type": part_type,
            "uri": uri,
            "tokens": tokens,
        }
        self.attachments.append(attachment)
        self._write(f"<|{part_type}|>")

    def _write_spoken(self) -> None:
        # Escape adjacent text parts together, since a special token could span a part boundary.
        start = self._length
        self._write(escape("".join(self._spoken)))
        self._spoken.clear()
        if self._is_learnt and self._length > start:
            self.loss_spans.append({"start": start, "end": self._length})

    def _write(self, fragment: str) -> None:
        self._pieces.append(fragment)
        self._length += len(fragment)


def _units(size: float | None, times: float = 1, per: int = 1) -> int:
    return math.ceil(size * times / per) if size and 0 < size < math.inf else 0
