"""Words as bytes: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()
