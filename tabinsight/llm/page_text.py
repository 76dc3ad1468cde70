"""Extract a page's title, links and visible text from HTML that may arrive in chunks."""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque

# Maximum trailing characters buffered for the next chunk. A longer tag split across chunks is kept as text.
_HELD_CHARACTERS = 2**24
# Longer than any delimiter needed to open or close a hidden element.
_MARK_CHARACTERS = 16

_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?![\w-]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_ATTRIBUTES = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+"""
# Elements that start a new line.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|option"
    "|p|pre|section|table|td|th|title|tr|ul"
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAG_NAMES})(?![\w-]){_ATTRIBUTES}>", re.I)
_TAG = re.compile(rf"<[A-Za-z/!?]{_ATTRIBUTES}>")
_TITLE = re.compile(r"<title(?![\w-])[^<>]*+>([^<]*+)", re.I)
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s>]++))""", re.I
)


def parse_page(markup: str) -> dict:
    """Return a page's ``title``, unresolved anchor ``links``, and ``text`` with one line per block element."""
    return IncrementalPageParser().read(markup, final=True)


class IncrementalPageParser:
    """Streaming version of ``parse_page`` that buffers potentially incomplete markup until the next chunk."""

    def __init__(self):
        self._held: dict[str, str] = defaultdict(str)

    def read(self, chunk: str, final: bool) -> dict:
        """Parse the next chunk. Concatenating the text returned for each chunk gives the full page text."""

        def consume_complete(stage: str, delimiter: str, text: str) -> str:
            text = self._held[stage] + text
            split_at = (
                len(text)
                if final
                else _rfind_or_end(delimiter, text, len(text) - _HELD_CHARACTERS)
            )
            self._held[stage] = text[split_at:]
            return text[:split_at]

        visible = consume_complete("blocks", "<", self._shown(chunk, final))
        title = _TITLE.search(visible)
        lines = consume_complete(
            "tags", "<", _BLOCK_TAG.sub("\n", visible.replace("\n", " "))
        )
        return {
            "title": " ".join(html.unescape(title[1]).split()) if title else None,
            "links": [
                html.unescape("".join(groups)) for groups in _LINK.findall(visible)
            ],
            "text": self._tidied(
                html.unescape(consume_complete("entities", "&", _TAG.sub("", lines)))
            ),
        }

    def _shown(self, chunk: str, final: bool) -> str:
        """Strip hidden elements from the markup. If one may still be open, buffer only its start and end."""
        markup = self._held["hidden"] + chunk
        if final:
            return _HIDDEN.sub("", markup)
        last_match = next(iter(deque(_HIDDEN.finditer(markup), 1)), None)
        if last_match and last_match.end() == len(markup):
            split_at = last_match.start()
            pending = re.sub(r"\s+", " ", last_match[0])
            if len(pending) > 2 * _MARK_CHARACTERS:
                pending = f"<{last_match[1] or '!--'} {pending[-_MARK_CHARACTERS:]}"
        else:
            split_at = _rfind_or_end(
                "<",
                markup,
                max(
                    last_match.end() if last_match else 0,
                    len(markup) - _MARK_CHARACTERS,
                ),
            )
            pending = markup[split_at:]
        self._held["hidden"] = pending
        return _HIDDEN.sub("", markup[:split_at])

    def _tidied(self, text: str) -> str:
        """Collapse whitespace and drop empty lines.

        A "." placeholder represents previously emitted text, so the whitespace between chunks is preserved.
        """
        prefix = self._held["gap"]
        text = prefix + text
        normalised = "\n".join(
            filter(None, (" ".join(line.split()) for line in text.split("\n")))
        )
        if normalised:
            trailing_whitespace = text[len(text.rstrip()) :]
            self._held["gap"] = "." + (
                "\n" if "\n" in trailing_whitespace else trailing_whitespace[:1]
            )
        return normalised[1:] if prefix else normalised


def _rfind_or_end(delimiter: str, text: str, start: int) -> int:
    """Return the last index of ``delimiter`` at or after ``start``, or ``len(text)`` if it is not found."""
    index = text.rfind(delimiter, max(start, 0))
    return index if index >= 0 else len(text)
