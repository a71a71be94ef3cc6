"""Words of a text as runs of letters, digits and non-ASCII characters, with A-Z in lower case."""

from __future__ import annotations

# Every ASCII character that is no letter or digit becomes a space; bytes of other characters stay.
_FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of the whole text in order, as UTF-8; none if it is null."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()
