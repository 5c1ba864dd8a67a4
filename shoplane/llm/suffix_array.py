"""Suffix arrays by induced sorting, and their common prefixes, in whole-array steps."""

from __future__ import annotations

import numpy as np

from shoplane.llm.words import BASE, _INVERSE, mix, powers

# Reduced texts with more distinct symbols are ranked by doubling.
MOST_BUCKETS = 4096


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, induced from the leftmost-smaller ones ``seeds`` in theirs.

    A suffix and the one that starts a symbol before it keep their order within
    the bucket of that symbol.  So the falling suffixes follow from a sweep over the
    buckets upwards, and the rising ones from a sweep downwards.
    """
    sizes = np.bincount(text, minlength=symbols)
    tails = np.cumsum(sizes)
    heads = tails - sizes
    order = np.full(len(text), -1, np.int64)

    def push(batch: np.ndarray, kind: bool, ends: np.ndarray, step: int) -> None:
        before = batch[batch > 0] - 1
        before = before[rising[before] == kind]
        if len(before):
            symbol = text[before]
            found = np.bincount(symbol, minlength=symbols)
            place = np.repeat(ends - step * (np.cumsum(found) - found), found) + step * np.arange(len(before))
            order[place] = before[np.argsort(symbol, kind="stable")]
            ends += step * found

    first = text[seeds]
    by = np.argsort(first, kind="stable")[::-1]
    seeded = np.bincount(first, minlength=symbols)
    planted = seeds[by[::-1]]
    limits = np.concatenate([[0], np.cumsum(seeded)])
    filled = heads.copy()
    order[filled[text[-1]]] = len(text) - 1
    filled[text[-1]] += 1
    used = np.flatnonzero(sizes)
    for c in used:
        at = heads[c]
        while at < filled[c]:
            end = filled[c]
            push(order[at:end], False, filled, 1)
            at = end
        push(planted[limits[c] : limits[c + 1]], False, filled, 1)
    free = tails - 1
    for c in used[::-1]:
        at = tails[c] - 1
        while at > free[c]:
            end = free[c]
            push(order[end + 1 : at + 1][::-1], True, free, -1)
            at = end
        push(order[heads[c] : filled[c]][::-1], True, free, -1)
    return order


def _rank_by_doubling(names: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``names`` by ranking ever longer beginnings."""
    rank, length, n = names.astype(np.int64), 1, len(names)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ranked = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        rank = np.empty(n, np.int64)
        rank[order] = ranked
        if ranked[-1] == n - 1:
            return order
        length *= 2


def suffix_array(text: np.ndarray, symbols: int = 256) -> np.ndarray:
    """Starts of all suffixes of ``text`` (integers below ``symbols``) in order.

    Suffixes are rising or falling by whether the next one is larger; a rising one
    after a falling one is leftmost smaller.  The substrings between those
    are sorted and named, the text of their names is sorted in turn, and
    the order of all other suffixes is induced from it.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    up = np.append(text[turns[:-1]] < text[turns[:-1] + 1], False)
    rising = np.repeat(up, np.diff(turns, prepend=-1))
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    order = _induce(text, rising, leftmost, symbols)
    if len(leftmost) < 2:
        return order
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    ends = np.append(leftmost[1:] + 1, n)
    marks = mix((sums[ends] - sums[leftmost]) * powers(_INVERSE, n)[leftmost]) + (ends - leftmost).astype(np.uint64)
    marks[-1:] += np.uint64(1) << np.uint64(63)
    number = np.full(n, -1, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    found = number[order]
    found = found[found >= 0]
    names = np.empty(len(leftmost), np.int64)
    named = np.cumsum(np.concatenate([[0], marks[found[1:]] != marks[found[:-1]]]))
    names[found] = named
    count = int(named[-1]) + 1
    if count < len(leftmost):
        found = suffix_array(names, count) if count <= MOST_BUCKETS else _rank_by_doubling(names)
    return _induce(text, rising, leftmost[found], symbols)


def shared_beginnings(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in the order of their first ``length`` bytes, without those alone with theirs.

    Returns places in ``starts``, equal beginnings next to each other, and where each run of
    equal ones begins.  All suffixes must be at least that long.  The order is refined a
    few bytes at a time, and a suffix leaves as soon as no other begins like it.
    """
    padded = np.concatenate([text.astype(np.uint8), np.zeros(8, np.uint8)])
    eight = np.ndarray((len(text) + 1,), ">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    order, group, heads, depth = np.arange(len(starts)), np.zeros(len(starts), np.uint64), np.zeros(0, np.int64), 0
    while depth < length and len(order):
        taken = min((64 - int(group[-1]).bit_length()) // 8, length - depth)
        key = eight[starts[order] + depth] >> np.uint64(64 - 8 * taken)
        if depth:
            key |= group << np.uint64(8 * taken)
        by = np.argsort(key)
        order, key = order[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        shared = ~(new & np.append(new[1:], True))
        order, new = order[shared], new[shared]
        heads, group, depth = np.flatnonzero(new), np.cumsum(new).astype(np.uint64), depth + taken
    return order, heads


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it.

    In text order a suffix shares at least one byte less than the suffix one byte
    before it.  Only where the preceding bytes differ is the value more than that,
    so only those pairs are compared, and the rest follows from a running maximum.
    """
    n = len(text)
    padded = np.concatenate([text.astype(np.uint8), np.zeros(8, np.uint8)])
    eight = np.ndarray((n + 1,), "<u8", buffer=padded, strides=(1,)).copy()
    a, b = order[:-1], order[1:]
    own = np.flatnonzero((a == 0) | (b == 0) | (text[a - 1] != text[b - 1]))
    a, b = a[own], b[own]
    shared, active = np.zeros(len(own), np.int64), np.arange(len(own))
    while len(active):
        i, j = a[active] + shared[active], b[active] + shared[active]
        differ = eight[np.minimum(i, n)] ^ eight[np.minimum(j, n)]
        same = (differ == 0) & (i + 8 <= n) & (j + 8 <= n)
        ended, rest = active[~same], differ[~same]
        more = np.zeros(len(ended), np.int64)
        for k in range(1, 9):
            more += (rest << np.uint64(64 - 8 * k)) == 0
        shared[ended] += np.minimum(more, n - np.maximum(i, j)[~same])
        active = active[same]
        shared[active] += 8
    reach = np.zeros(n, np.int64)
    reach[b] = shared + b
    permuted = np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)
    found = permuted[order]
    found[:1] = 0
    return found
