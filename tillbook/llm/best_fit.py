"""Best-fit-decreasing bin packing over a histogram of sizes, with bins in an AVL tree keyed by remaining capacity."""

from collections.abc import Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]


class Bin(NamedTuple):
    room: int
    number: int


class BinAssignment(NamedTuple):
    """Assigns the next ``items`` items, in order of decreasing size, to bin ``number``."""

    number: int
    items: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, max_bins: int | None = None
) -> list[BinAssignment]:
    """Pack items, given as (size, count) with positive sizes, largest first into the fullest bin that fits them.

    A new bin is opened only if no existing bin fits, and an item larger than ``capacity`` gets its own bin. Once
    ``max_bins`` are open, an item that fits nowhere overfills the emptiest bin instead. A bin remains the best fit
    while equal-sized items fit, so they are placed in one batch and the cost scales with the number of sizes and
    bins rather than items.
    """
    tree, num_bins, assignments = None, 0, []
    for size, count in sorted(histogram, reverse=True):
        while count:
            target_bin = _find_best_fit_bin(tree, size)
            if target_bin is None and num_bins != max_bins:
                target_bin = Bin(capacity, num_bins)
                num_bins = num_bins + 1
            else:
                target_bin = target_bin or _find_emptiest_bin(tree)
                tree = _remove(tree, target_bin)
            num_placed = min(count, max(target_bin.room // size, 1))
            tree = _insert(
                tree, Bin(target_bin.room - num_placed * size, target_bin.number)
            )
            assignments.append(BinAssignment(target_bin.number, num_placed))
            count -= num_placed
    return assignments


def balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Return the per-bin load under an even split, excluding items large enough to need their own bin."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * num_bins <= total_size:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return -(-total_size // num_bins)


class _Node(NamedTuple):
    left: "_Node | None"
    bin: Bin
    right: "_Node | None"
    height: int


def _find_best_fit_bin(node: _Node | None, size: int) -> Bin | None:
    best = None
    while node:
        best, node = (
            (node.bin, node.left) if node.bin.room >= size else (best, node.right)
        )
    return best


def _find_emptiest_bin(node: _Node) -> Bin:
    return _find_emptiest_bin(node.right) if node.right else node.bin


def _insert(node: _Node | None, new_bin: Bin) -> _Node:
    if node is None:
        return _make_node(None, new_bin, None)
    if new_bin < node.bin:
        return _rebalance(_insert(node.left, new_bin), node.bin, node.right)
    return _rebalance(node.left, node.bin, _insert(node.right, new_bin))


def _remove(node: _Node, target_bin: Bin) -> _Node | None:
    if target_bin < node.bin:
        return _rebalance(_remove(node.left, target_bin), node.bin, node.right)
    if target_bin > node.bin:
        return _rebalance(node.left, node.bin, _remove(node.right, target_bin))
    if node.left is None:
        return node.right
    predecessor = _find_emptiest_bin(node.left)
    return _rebalance(_remove(node.left, predecessor), predecessor, node.right)


def _rebalance(left: _Node | None, root_bin: Bin, right: _Node | None) -> _Node:
    """Join two trees whose heights differ by at most two, rotating so that they differ by at most one."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.bin, _make_node(inner, root_bin, right))
        return _make_node(
            _make_node(outer, left.bin, inner.left),
            inner.bin,
            _make_node(inner.right, root_bin, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, root_bin, inner), right.bin, outer)
        return _make_node(
            _make_node(left, root_bin, inner.left),
            inner.bin,
            _make_node(inner.right, right.bin, outer),
        )
    return _make_node(left, root_bin, right)


def _make_node(left: _Node | None, root_bin: Bin, right: _Node | None) -> _Node:
    return _Node(left, root_bin, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
