"""Cut texts into comparable words, as UTF-8 bytes."""

from __future__ import annotations

#: One entry per byte: A-Z become a-z; digits, a-z and all bytes of non-ASCII letters stay; every
#: other byte separates words.
_PLAIN = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a text in order, without case and punctuation; none for NULL."""
    return (text or b"").translate(_PLAIN).split()
