"""Which 64-bit fingerprints in sorted buckets differ in few bits, 64 comparisons at a time."""

from __future__ import annotations

import numpy as np

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: (row, block) comparisons in memory at once.
AT_ONCE = 1 << 17


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows one label, the least row number of their group. Changes ``labels``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (nearer := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = nearer


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Blocks of 64 fingerprints turned on their side: word i of a block holds bit i of each."""
    blocks = -(-len(prints) // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    turned = np.ascontiguousarray(bits.reshape(blocks, 64, 64).transpose(0, 2, 1))
    return np.packbits(turned, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def within_radius(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, wanted: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``queries[k]`` with block ``blocks[k]``, but only its members set in ``wanted[k]``.

    Returns the k with any member within ``radius`` bits, and those members as a
    mask. Differences go into bitwise carry-save counters that start so high that
    a count beyond the radius overflows. Comparisons whose members have all
    overflowed are abandoned on the way.
    """
    at, near = np.arange(len(queries)), wanted.copy()
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    counters = [np.full(len(at), ALL if bias >> i & 1 else 0, np.uint64) for i in range(width)]
    for bit in range(0, 64, 2):
        first, second = (
            planes[blocks[at], i] ^ (np.uint64(0) - (queries[at] >> np.uint64(i) & np.uint64(1)))
            for i in (bit, bit + 1)
        )
        both = first ^ second
        carry = first & second | both & counters[0]
        counters[0] ^= both
        for i in range(1, width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        near &= ~carry
        if bit % 8 == 6:
            open_ = near != 0
            if np.count_nonzero(open_) < 0.7 * len(at):
                at, near = at[open_], near[open_]
                counters = [c[open_] for c in counters]
    return at[near != 0], near[near != 0]


def link_buckets(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by bucket key, the least row number each is linked to within its bucket.

    Rows of one bucket whose fingerprints differ in at most ``radius`` bits are
    linked, directly or through others.
    """
    n = len(keys)
    labels = np.arange(n)
    if n < 2:
        return labels
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    ends = np.repeat(edges[1:], np.diff(edges))
    rows = np.flatnonzero(ends - np.arange(n) > 1)  # those with later rows in their bucket
    if not len(rows):
        return labels
    planes = bit_planes(prints)
    first, last = (rows + 1) // 64, (ends[rows] - 1) // 64
    upto = np.cumsum(last - first + 1)
    start = 0
    while start < len(rows):
        done = upto[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(upto, done + AT_ONCE, "right")))
        count = (last - first + 1)[start:stop]
        row = np.repeat(rows[start:stop], count)
        block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        block += np.repeat(first[start:stop], count)
        low = np.maximum(row + 1 - 64 * block, 0).astype(np.uint64)
        high = np.minimum(ends[row] - 64 * block, 64).astype(np.uint64)
        wanted = (ALL << low) & (ALL >> (np.uint64(64) - high))
        k, near = within_radius(planes, prints[row], block, wanted, radius)
        if len(k):
            # Rows that see the same members of a block share one expansion of them.
            seen, which = np.unique(np.stack([block[k].astype(np.uint64), near]), axis=1, return_inverse=True)
            bits = np.unpackbits(np.ascontiguousarray(seen[1]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            least = 64 * seen[0].astype(np.int64) + bits.argmax(axis=1)
            group, member = np.nonzero(bits)
            merge_labels(
                labels,
                np.r_[row[k], least[group]],
                np.r_[least[which.ravel()], 64 * seen[0].astype(np.int64)[group] + member],
            )
        start = stop
    return labels
