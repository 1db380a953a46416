"""The sorted suffixes of many short texts, each up to the length that is compared.

Only suffixes of at least that length take part. Sorted, those with the same first bytes are
neighbours, so one pass over them finds the earliest text of each.
"""

from __future__ import annotations

import numpy as np


def earliest_holders(data: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``data`` at which ``length`` bytes of one text start, the smallest id
    of a text that holds the same bytes.

    ``data`` has the texts one after the other, of ``sizes`` bytes each and with an id each. At
    places where too little of a text is left, the result has no meaning.
    """
    found = np.zeros(len(data), np.int64)
    numbers = np.maximum(sizes - length + 1, 0)  # of suffixes that are long enough
    if not numbers.any():
        return found
    text_of = np.repeat(np.arange(len(sizes)), numbers)
    starts = np.arange(len(text_of)) + (np.cumsum(sizes) - sizes - np.cumsum(numbers) + numbers)[text_of]
    places = np.ndarray(len(data) - length + 1, f"S{length}", np.ascontiguousarray(data), strides=(1,))
    suffixes = places[starts]
    order = np.argsort(suffixes)
    suffixes = suffixes[order]
    first = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]])
    holders = np.minimum.reduceat(ids[text_of[order]], first)
    found[starts[order]] = np.repeat(holders, np.diff(np.append(first, len(order))))
    return found
