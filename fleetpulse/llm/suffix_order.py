"""Deep-shallow sorting of fixed-width windows of a byte buffer.

Shallow: windows are sorted by two keys of eight bytes, as multikey quicksort does with one byte at
a time. Deep: windows that agree on those sixteen bytes have long common prefixes; a blind trie
orders them. It is built level by level for all groups at once: each group skips the bytes on which
all of its members agree and branches on the first byte on which they do not.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def rank_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of an (n, width) byte matrix, and the first place of each group of equal rows."""
    n, width = windows.shape
    if width < SHALLOW:
        raise ValueError(f"windows need {SHALLOW} bytes at least")
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys = np.ascontiguousarray(windows[:, :SHALLOW]).view(">u8").astype(np.uint64)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys = keys[order]
    new = np.ones(n, dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, n))
    places = np.flatnonzero(np.repeat(sizes > 1, sizes))  # windows still in company
    while len(places):
        heads = np.flatnonzero(new[places])
        group = np.cumsum(new[places]) - 1
        rows = windows[order[places], SHALLOW:]
        differs = rows != rows[heads[group]]
        common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        branch = np.minimum.reduceat(common, heads)[group]
        open_ = branch < width
        places, group, rows, branch = places[open_], group[open_], rows[open_], branch[open_]
        if not len(places):
            break
        letters = rows[np.arange(len(rows)), branch]
        step = np.lexsort((letters, group))
        order[places] = order[places[step]]
        letters = letters[step]
        change = np.ones(len(places), dtype=bool)
        change[1:] = (letters[1:] != letters[:-1]) | (group[1:] != group[:-1])
        new[places] = change
        alone = change & np.append(change[1:], True)
        places = places[~alone]
    return order, np.flatnonzero(new)
