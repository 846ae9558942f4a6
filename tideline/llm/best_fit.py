"""Best-fit-decreasing bin packing over a histogram of item sizes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]
Key = tuple[int, int]


class BinAssignment(NamedTuple):
    """Assignment of the next ``items`` items, in descending size order, to bin ``number``."""

    items: int
    number: int


class AvlNode(NamedTuple):
    """An AVL tree node keyed by ``(remaining capacity, bin ID)``."""

    left: AvlNode | None
    key: Key
    right: AvlNode | None
    height: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Assign each item, largest first, to the bin with the least remaining capacity that fits it.

    ``histogram`` holds ``(size, count)`` pairs in descending size order. Ties are broken by bin ID,
    and an item larger than ``capacity`` gets its own bin. The chosen bin remains the best fit for
    that size until it runs out of space, so items of equal size are assigned in batches.
    """
    tree, num_bins, assignments = None, 0, []
    for size, count in histogram:
        while count:
            if best_bin := ceiling(tree, (size, 0)):
                (free_space, bin_id), tree = best_bin, remove(tree, best_bin)
            else:
                free_space = max(capacity, size)
                bin_id = num_bins
                num_bins = num_bins + 1
            num_packed = min(count, free_space // size)
            tree = insert(tree, (free_space - num_packed * size, bin_id))
            count = count - num_packed
            prev_count = (
                assignments.pop().items
                if assignments and assignments[-1].number == bin_id
                else 0
            )
            assignments.append(BinAssignment(prev_count + num_packed, bin_id))
    return assignments


def find_min_capacity_packing(
    histogram: Histogram, max_bins: int
) -> list[BinAssignment]:
    """Pack into at most ``max_bins`` bins, using binary search to minimize the bin capacity."""
    low = _balanced_bin_load(histogram, max_bins) - 1
    step = 1
    while (
        count_bins(assignments := best_fit_decreasing(histogram, low + step)) > max_bins
    ):
        low, step = low + step, 4 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        if count_bins(candidate := best_fit_decreasing(histogram, mid)) > max_bins:
            low = mid
        else:
            high, assignments = mid, candidate
    return assignments


def count_bins(assignments: Sequence[BinAssignment]) -> int:
    return max((assignment.number for assignment in assignments), default=-1) + 1


def _balanced_bin_load(histogram: Histogram, num_bins: int) -> int:
    """Return the mean load of the remaining bins after each item above that mean gets its own bin."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total:
            break
        total = total - size * count
        num_bins = num_bins - count
    return max(-(-total // num_bins), 1)


def ceiling(tree: AvlNode | None, key: Key) -> Key | None:
    """Return the smallest key greater than or equal to ``key``, or ``None`` if there is none."""
    result = None
    while tree:
        result, tree = (
            (tree.key, tree.left) if tree.key >= key else (result, tree.right)
        )
    return result


def insert(tree: AvlNode | None, key: Key) -> AvlNode:
    if tree is None:
        return AvlNode(None, key, None, 1)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def remove(tree: AvlNode, key: Key) -> AvlNode | None:
    if key < tree.key:
        return _rebalance(remove(tree.left, key), tree.key, tree.right)
    if key > tree.key:
        return _rebalance(tree.left, tree.key, remove(tree.right, key))
    if tree.right is None:
        return tree.left
    successor = ceiling(tree.right, key)
    return _rebalance(tree.left, successor, remove(tree.right, successor))


def _rebalance(left: AvlNode | None, key: Key, right: AvlNode | None) -> AvlNode:
    """Join two trees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        new_left = _make_node(left.left, left.key, inner.left)
        return _make_node(new_left, inner.key, _make_node(inner.right, key, right))
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        new_right = _make_node(inner.right, right.key, right.right)
        return _make_node(_make_node(left, key, inner.left), inner.key, new_right)
    return _make_node(left, key, right)


def _make_node(left: AvlNode | None, key: Key, right: AvlNode | None) -> AvlNode:
    return AvlNode(left, key, right, max(_height(left), _height(right)) + 1)


def _height(tree: AvlNode | None) -> int:
    return tree.height if tree else 0
