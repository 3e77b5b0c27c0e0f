"""Whole numbers as bytes that compress well."""

from __future__ import annotations

import numpy as np


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32 as four runs of bytes, lowest first; high
    bytes are nearly always zero and compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
