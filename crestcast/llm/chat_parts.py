"""Typed content parts of a chat turn, and a visitor that flattens them into chat-template text.

    <s>[SYS]Be brief.[/SYS][INST]What is this? [IMAGE:0][/INST][REPLY]A cat.</s>

Any other role is rendered as `[ROLE]tool[/ROLE]its text[/TURN]`. A placeholder's number is its
index in the accompanying attachment list. Content that looks like a marker is escaped with a
backslash after the opening bracket; if backslashes are already there, one more is added.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

BOS_TOKEN = "<s>"
TRAINED_ROLE = "assistant"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

_MARKER_NAME_PATTERN = (
    r"/?(?:SYS|INST|REPLY|ROLE|TURN)\]|(?:IMAGE|AUDIO|DOCUMENT):[0-9]+\]"
)
_ESCAPE_RE = re.compile(rf"\[(?=\\*+(?:{_MARKER_NAME_PATTERN}))|<(?=\\*+/?s>)")
_UNESCAPE_RE = re.compile(
    rf"(?<=\[)\\(?=\\*+(?:{_MARKER_NAME_PATTERN}))|(?<=<)\\(?=\\*+/?s>)"
)
_OPENING_MARKER_RE = re.compile(
    r"\[(?:SYS|INST|REPLY)\]|\[ROLE\](.*?)\[/ROLE\]", re.DOTALL
)
_MARKER_TO_ROLE = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


def escape(text: str) -> str:
    """Escape anything in the text that looks like a marker."""
    return _ESCAPE_RE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse `escape` and return the original text."""
    return _UNESCAPE_RE.sub("", text) if "\\" in text else text


def count_words(text: str) -> int:
    """Count whitespace-separated words as an approximate token count."""
    return len(text.split())


@dataclass(frozen=True)
class TokenCosts:
    """A model's token cost for each part type. A marker costs one token."""

    text: Callable[[str], int] = count_words
    patch_pixels: int = 28
    unsized_image: int = 256
    per_audio_second: int = 25
    per_page: int = 256


@dataclass(frozen=True)
class Text:
    """A plain text part."""

    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment with its dimensions in pixels."""

    uri: str | None
    width: int
    height: int

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment with its duration in seconds."""

    uri: str | None
    seconds: float

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment with its page count."""

    uri: str | None
    pages: int

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def part_of(fields: dict) -> Part:
    """Parse a struct into a typed part.

    Missing, negative or out-of-range numeric fields default to 0. A part with an unknown `type` is
    treated as a document if it has a `uri`, and as text otherwise.
    """

    def get_numeric_field(name: str) -> float:
        return value if 0 < (value := fields.get(name) or 0) < 2**31 else 0

    part_type = fields.get("type")
    uri = fields.get("uri")
    if part_type == "image":
        return Image(uri, get_numeric_field("width"), get_numeric_field("height"))
    if part_type == "audio":
        return Audio(uri, get_numeric_field("seconds"))
    if part_type == "document" or (part_type != "text" and uri is not None):
        return Document(uri, get_numeric_field("pages"))
    return Text(fields.get("text") or "")


class Flattener:
    """Visitor that renders turns as text and tracks loss spans, attachments and token counts."""

    def __init__(self, costs: TokenCosts):
        self.costs = costs
        self.length = self.n_turns = self.n_tokens = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []
        self._pieces: list[str] = []
        # Buffer adjacent text parts and escape them together, as a marker could span two parts.
        self._unwritten: list[str] = []
        self._trained = False
        self._write(BOS_TOKEN, 1)

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self._pieces)

    def visit_turn(self, role: str, parts: Iterable[Part]) -> None:
        opening, closing = TURN_MARKERS.get(role) or (
            f"[ROLE]{escape(role)}[/ROLE]",
            "[/TURN]",
        )
        self._write(opening, 1 if role in TURN_MARKERS else 2 + self.costs.text(role))
        self._trained = role == TRAINED_ROLE
        for part in parts:
            part.accept(self)
        self._write_texts()
        self._write(closing, 1)
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        self._unwritten.append(part.text)

    def visit_image(self, part: Image) -> None:
        patches = (
            math.ceil(side / self.costs.patch_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, math.prod(patches) or self.costs.unsized_image)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(part.seconds * self.costs.per_audio_second) or 1,
        )

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, (part.pages or 1) * self.costs.per_page)

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._write_texts()
        placeholder = f"[{kind.upper()}:{len(self.attachments)}]"
        self.attachments.append((kind, uri, self.length, n_tokens))
        self._write(placeholder, n_tokens)

    def _write_texts(self) -> None:
        text, self._unwritten = escape("".join(self._unwritten)), []
        if text:
            if self._trained:
                self.loss_spans.append((self.length, self.length + len(text)))
            self._write(text, self.costs.text(text))

    def _write(self, fragment: str, n_tokens: int) -> None:
        self._pieces.append(fragment)
        self.length += len(fragment)
        self.n_tokens += n_tokens


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn, leaving placeholders intact."""
    pos = len(BOS_TOKEN)
    while opening := _OPENING_MARKER_RE.match(formatted, pos):
        role = _MARKER_TO_ROLE.get(opening[0]) or unescape(opening[1])
        closing = TURN_MARKERS[role][1] if role in TURN_MARKERS else "[/TURN]"
        end = formatted.index(closing, opening.end())
        yield role, unescape(formatted[opening.end() : end])
        pos = end + len(closing)
    if pos != len(formatted):
        raise ValueError(f"no turn begins at position {pos}")
