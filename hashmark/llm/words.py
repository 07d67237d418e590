"""Word tokenization that ignores case and punctuation."""

from __future__ import annotations

import re

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# Non-ASCII whitespace and punctuation in the Latin-1, General Punctuation and CJK ranges.
_WIDE_PUNCTUATION = re.compile("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")


def tokenize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into case-folded alphanumeric words."""
    if not text.isascii():
        text = _WIDE_PUNCTUATION.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.lower().translate(_PUNCTUATION_TO_SPACE).split()
