"""Splitting whole Arrow columns into words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all ``texts`` in order, and the place of each text's first
    word (one more entry than texts).  Words are what lies between blanks,
    tabs and line ends; null texts have none."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    pieces = split.flatten()
    # Neighbouring gaps leave empty pieces.
    full = pc.not_equal(pieces, "").to_numpy(zero_copy_only=False)
    starts = np.cumsum(np.append(0, pc.list_value_length(split).to_numpy()))
    return pieces.filter(pa.array(full)), np.cumsum(np.append(0, full))[starts]
