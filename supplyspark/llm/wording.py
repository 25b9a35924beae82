"""Words of ASCII letters and digits and of all other characters, on UTF-8 bytes.

Everything else in ASCII separates words, and A-Z count as a-z.
"""

from __future__ import annotations

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a text, in order; none for NULL."""
    return text.translate(_PLAIN).split() if text else []


def plain_text(text: bytes | None) -> bytes:
    """The words of a text with single spaces between them."""
    return b" ".join(plain_words(text))
