"""Byte n-grams of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes handled at a time: bounds the memory of a task, whatever the length of a text.
CHUNK_BYTES = 1 << 20
_PAD = b" " * 8
# Keeps ASCII letters and everything beyond ASCII; digits, signs and white space become spaces.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_bytes(text: str | None) -> bytes:
    """The text in lower case as UTF-8, with a space for all that is no letter."""
    return (text or "").lower().encode("utf-8", "replace").translate(LETTERS)


def text_chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join texts to chunks of about ``limit`` bytes.

    Yields the bytes, the start of each part, and the index of the text it belongs to.
    Eight spaces surround a part. A longer text is cut into parts that overlap by seven
    bytes, so that each of its n-grams (up to eight bytes) lies in one of them.
    """
    parts, starts, owners, used = [_PAD], [], [], len(_PAD)
    for owner, text in enumerate(texts):
        for at in range(0, max(len(text), 1), limit):
            part = text[max(0, at - 7):at + limit]
            parts += (part, _PAD)
            starts.append(used - 1)
            owners.append(owner)
            used += len(part) + len(_PAD)
            if used >= limit:
                yield np.frombuffer(b"".join(parts), np.uint8), np.array(starts), np.array(owners)
                parts, starts, owners, used = [_PAD], [], [], len(_PAD)
    if owners:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(starts), np.array(owners)


def grams(data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` bytes (up to 8) from each position on, as one number each."""
    windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return windows & np.uint64((1 << 8 * n) - 1)


def slots(codes: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """A hash of each code below 2 ** ``bits``."""
    mixed = (codes + np.uint64(salt)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def part_sums(values: np.ndarray, starts: np.ndarray, owners: np.ndarray, into: np.ndarray) -> None:
    """Add the sum of ``values`` over each part to its text's place in ``into``."""
    np.add.at(into, owners, np.add.reduceat(values, starts))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and how often each occurs; for integers, faster than ``np.unique``."""
    ordered = np.sort(values)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return ordered[first], np.diff(np.append(first, len(ordered)))
