"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy steps.

Inducing is sequential by nature: a suffix is placed when its successor is scanned. But
every entry before the next empty place is final, so the scan moves in whole blocks.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each suffix: is it smaller than the one after it? The last one counts as such."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int64)))
    changes = np.where(step != 0, np.arange(n - 1), n - 1)
    changes = np.minimum.accumulate(changes[::-1])[::-1]
    return np.append(np.append(step, 1)[changes] > 0, True)


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """Sort all suffixes from the order of ``seeds``, the leftmost smaller ones."""
    n = len(text)
    size, large = np.bincount(text, minlength=letters), np.bincount(text[~small], minlength=letters)
    stop = np.cumsum(size)
    start, middle = stop - size, stop - size + large
    out = np.full(n, -1, dtype=np.int64)

    places = np.arange(n)
    # Does the suffix follow one that is larger, or smaller, than it? Place -1 stands for none.
    after_large, after_small = (np.concatenate([[False], x[:-1], [False]]) for x in (~small, small))

    def place(suffixes: np.ndarray, edge: np.ndarray, step: int) -> None:
        """Put suffixes next to the edge of their letter's bucket, in this order."""
        letter = text[suffixes]
        order = letter.argsort(kind="stable")
        letter = letter[order]
        rank = places[: len(letter)] - letter.searchsorted(letter)
        # Of the entries of a letter, the last one sets the new edge.
        if step > 0:
            at = edge[letter] + rank
            edge[letter] = at + 1
        else:
            at = edge[letter] - rank - 1
            edge[letter] = at
        out[at] = suffixes[order]

    place(seeds[::-1], stop.copy(), -1)
    edge, at = start.copy(), 0
    waiting, k = np.flatnonzero(start < middle).tolist(), 0
    while at < n:
        while k < len(waiting) and edge[waiting[k]] == middle[waiting[k]]:
            k += 1
        until = edge[waiting[k]] if k < len(waiting) else n
        found = out[at:until]
        found = found[after_large[found]] - 1
        if len(found):
            place(found, edge, 1)
        at = until

    last = out[0]
    out[np.repeat(middle, size - large) + np.arange(n - large.sum()) - np.repeat(np.cumsum(size - large) - (size - large), size - large)] = -1
    out[0] = last
    edge, at = stop.copy(), n
    middle[text[-1]] += 1  # the last suffix is in place
    waiting = np.flatnonzero(middle < stop).tolist()
    while at > 0:
        while waiting and edge[waiting[-1]] <= middle[waiting[-1]]:
            waiting.pop()
        until = edge[waiting[-1]] if waiting else 0
        found = out[until:at][::-1]
        found = found[after_small[found]] - 1
        if len(found):
            place(found, edge, -1)
        at = until
    return out


def suffix_array(text: np.ndarray, letters: int) -> np.ndarray:
    """Starts of all suffixes in order; ``text`` must end with its only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, dtype=np.int64)
    small = _smaller_than_next(text)
    leftmost = np.append(False, small[1:] & ~small[:-1])
    seeds = np.flatnonzero(leftmost)
    order = _induce(text, small, seeds, letters)
    order = order[leftmost[order]]
    # Name the substrings between seeds: equal ones, now neighbours, share a name.
    length = np.zeros(n, dtype=np.int64)
    length[seeds] = np.append(np.diff(seeds), 0) + 1
    same = np.flatnonzero(length[order[1:]] == length[order[:-1]])
    k = 0
    equal = np.zeros(len(order) - 1, dtype=bool)
    while len(same):
        same = same[text[order[same] + k] == text[order[same + 1] + k]]
        k += 1
        ended = length[order[same]] == k
        equal[same[ended]] = True
        same = same[~ended]
    name = np.zeros(n, dtype=np.int64)
    name[order] = np.append(0, np.cumsum(~equal))
    reduced = name[seeds]
    if equal.any():
        seeds = seeds[suffix_array(reduced, int(reduced.max()) + 1)]
    else:
        seeds = seeds[np.argsort(reduced)]
    return _induce(text, small, seeds, letters)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, by start: the one before it in order, and how long both agree.

    Where the letters before two neighbours are equal, the length follows from that of
    the suffix one place to the left; only the others are compared.
    """
    n = len(text)
    before = np.empty(n, dtype=np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    follows = np.zeros(n, dtype=bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[np.maximum(before[1:], 1) - 1])
    padded = np.append(text, np.zeros(8, dtype=np.uint8))
    eight = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        eight |= padded[k : k + n].astype(np.uint64) << np.uint64(8 * k)
    length = np.zeros(n, dtype=np.int64)
    active = np.flatnonzero(~follows & (before >= 0))
    while len(active):
        differ = eight[active + length[active]] ^ eight[before[active] + length[active]]
        ended = differ != 0
        low = differ[ended]
        length[active[ended]] += np.log2((low & (~low + np.uint64(1))).astype(np.float64)).astype(np.int64) >> 3
        active = active[~ended]
        length[active] += 8
    last = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return before, length[last] - (np.arange(n) - last)
