"""64-bit hashes of words and word sequences, computed for whole blocks of text at once.

Words are what ASCII whitespace separates.
"""

from __future__ import annotations

import re

import numpy as np

_BLOCK = 4 << 20  # bytes hashed at a time
_BREAK = re.compile(rb"[ \t-\r]")
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads each number over all 64 bits, one to one."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _block_hashes(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(block, np.uint8)
    space = _SPACES[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    # Each byte has a factor that depends on its place in the word.
    begin = np.zeros(len(data), np.int64)
    begin[starts] = starts
    place = np.arange(len(data)) - np.maximum.accumulate(begin)
    values = (data + np.uint64(1)) * _mixed(np.arange(1, int(place.max()) + 2, dtype=np.uint64))[place]
    values[space] = 0
    return _mixed(np.add.reduceat(values, starts)), starts


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the text, and the byte where it starts."""
    hashes, starts, start = [], [], 0
    while start < len(text):
        cut = _BREAK.search(text, start + _BLOCK)
        stop = cut.start() if cut else len(text)
        found, places = _block_hashes(text[start:stop])
        hashes.append(found)
        starts.append(places + start)
        start = stop
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def words_of_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, one after the other, and where each text's words begin and end."""
    hashes, starts = word_hashes(b" ".join(texts))
    bytes_before = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes, np.searchsorted(starts, bytes_before)


def _after(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` words from each word on, as far as there are so many."""
    count = max(0, len(words) - size + 1)
    found, length, power, width = np.zeros(count, np.uint64), 0, words, 1
    while length < size:
        if size & width:
            found = _after(found, power[length : length + count])
            length += width
        power = _after(power[:-width], power[width:])
        width *= 2
    return found
