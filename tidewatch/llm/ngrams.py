"""Hashed character n-grams of whole texts, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 20


def hashed_ngrams(text: str | None, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """Buckets (below 2**bits) of all n-grams of the lower-cased text's UTF-8 bytes.

    Arrays come one for each size and megabyte of text, so memory stays flat on
    very long texts; every n-gram, repeats included, is in exactly one of them.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data), _CHUNK):
        for size in sizes:
            part = data[at:at + _CHUNK + size - 1].astype(np.uint64)
            n = len(part) - size + 1
            if n < 1:
                continue
            codes = part[:n].copy()
            for i in range(1, size):
                codes <<= np.uint64(8)
                codes |= part[i:i + n]
            codes += np.uint64(size << 56)
            codes *= _MIX
            codes >>= np.uint64(64 - bits)
            yield codes.view(np.int64)
