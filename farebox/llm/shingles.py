"""Sets of five-word shingles as sorted 64-bit hashes, computed for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WIDTH = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def _mix(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    state = (state + words) * _FACTOR
    return state ^ (state >> _SHIFT)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text (UTF-8 bytes), ascending.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A
    text of one to four words has one shingle, the whole sequence; one
    without words has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string(), safe=False)))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
    flat = words.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in flat.dictionary.to_pylist()),
                         np.uint64, len(flat.dictionary))
    blank = pc.index(flat.dictionary, "").as_py()
    ids = flat.indices.to_numpy(zero_copy_only=False)
    kept = ids != blank
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    hashes = hashes[ids[kept]]
    windows = np.zeros(max(len(hashes) - WIDTH + 1, 0), np.uint64)
    for i in range(WIDTH):
        windows = _mix(windows, hashes[i:i + len(windows)])
    for start, stop in zip(ends[:-1], ends[1:]):
        if stop - start >= WIDTH:
            yield np.unique(windows[start:stop - WIDTH + 1])
        elif stop > start:
            whole = np.array([stop - start], np.uint64)
            for h in hashes[start:stop]:
                whole = _mix(whole, h)
            yield whole
        else:
            yield np.empty(0, np.uint64)
