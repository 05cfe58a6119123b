"""Words, spans and hashes of UTF-8 texts, computed on whole byte arrays.

The functions take one text as a ``numpy`` array of bytes, so a task handles a
text in a few vector operations and never loops over its characters. Memory is
about fifty bytes for each byte of the longest text in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Multipliers of the two polynomial hashes (odd, so they have inverses modulo 2**64).
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

#: True for bytes of a word when white space (0x20, 0x09 to 0x0D) separates words.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Lower-cases A-Z, keeps digits, letters and all non-ASCII bytes, and turns every other byte into a space.
FOLD = np.full(256, 0x20, dtype=np.uint8)
FOLD[0x30:0x3A] = np.arange(0x30, 0x3A)
FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
FOLD[0x80:] = np.arange(0x80, 0x100)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def texts(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The bytes of each value of a string or binary column; None for NULL."""
    binary = column.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    if len(binary) == 0:
        return
    at = np.frombuffer(offsets, dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    valid = binary.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(binary)):
        yield flat[at[i] : at[i + 1]] if valid[i] else None


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers.get(base, (None, None))
    if up is None or len(up) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, base, dtype=np.uint64)
        back = np.full(size, pow(base, -1, 2**64), dtype=np.uint64)
        steps[0] = back[0] = 1
        up, down = np.cumprod(steps), np.cumprod(back)
        if size <= 1 << 22:
            _powers[base] = (up, down)
    return up, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    up, down = _powers_of(BASES[which], len(data) + 1)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=prefix[1:])
    h = (prefix[ends] - prefix[starts]) * down[starts]
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))


def spans_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    padded = np.zeros(len(mask) + 2, dtype=np.int8)
    padded[1:-1] = mask
    edges = np.flatnonzero(np.diff(padded))
    return edges[::2], edges[1::2]


def line_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines between line feeds; a text without one is a single line."""
    breaks = np.flatnonzero(data == 0x0A)
    return np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(data)]))


def rolled(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each window of ``width`` consecutive word hashes; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count].copy()
    for k in range(1, width):
        total = total * np.uint64(BASES[1]) + words[k : k + count]
    return mix(total)


def folded_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words after folding case and punctuation (see ``FOLD``)."""
    folded = FOLD[data]
    starts, ends = spans_of(folded != 0x20)
    return starts, ends, span_hashes(folded, starts, ends)
