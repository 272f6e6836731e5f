"""Words of UTF-8 texts inside Arrow tasks.

A text is mapped byte by byte (A-Z to a-z, separators to a space) and split, so
words of several bytes per character stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_BYTES = bytes(range(256))
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"


def word_table(digits: bool) -> bytes:
    """Translation table that keeps letters, characters beyond ASCII and, if
    asked for, digits; A-Z become a-z and everything else a space."""
    kept = _LETTERS + (b"0123456789" if digits else b"")
    return bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or b in kept else 32 for b in _BYTES)


def words_of(column: pa.Array, table: bytes) -> Iterator[list[bytes]]:
    """The words of every text of an Arrow string column; none for null."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py().translate(table).split() if text.is_valid else []
