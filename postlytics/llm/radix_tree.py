"""An adaptive radix tree over byte strings: nodes change their layout as they fill, and lone paths are compressed."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Listed:
    """Up to 16 children, with their first bytes in ascending order beside them."""

    __slots__ = ("firsts", "nodes")

    def __init__(self) -> None:
        self.firsts, self.nodes = bytearray(), []

    def get(self, first: int) -> Node | None:
        index = self.firsts.find(first)
        return self.nodes[index] if index >= 0 else None

    def put(self, first: int, node: Node) -> Listed | Indexed:
        if len(self.nodes) == 16:
            larger = Indexed()
            for known, child in zip(self.firsts, self.nodes):
                larger.put(known, child)
            return larger.put(first, node)
        index = bisect_left(self.firsts, first)
        self.firsts.insert(index, first)
        self.nodes.insert(index, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children; a table of 256 bytes says where each stands, counted from 1."""

    __slots__ = ("index", "nodes")

    def __init__(self) -> None:
        self.index, self.nodes = bytearray(256), []

    def get(self, first: int) -> Node | None:
        place = self.index[first]
        return self.nodes[place - 1] if place else None

    def put(self, first: int, node: Node) -> Indexed | Direct:
        if len(self.nodes) == 48:
            larger = Direct()
            for known, place in enumerate(self.index):
                if place:
                    larger.put(known, self.nodes[place - 1])
            return larger.put(first, node)
        self.nodes.append(node)
        self.index[first] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.index if place)


class Direct:
    """A place for each of 256 children."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def get(self, first: int) -> Node | None:
        return self.nodes[first]

    def put(self, first: int, node: Node) -> Direct:
        self.nodes[first] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The bytes that lead here from the node above, the value of the key that ends here, and the nodes below."""

    __slots__ = ("path", "value", "below")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value, self.below = path, value, Listed()


def shared_bytes(one: bytes, other: bytes) -> int:
    """Length of the longest common prefix, found by halving."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[low:middle] == other[low:middle] else (low, middle - 1)
    return low


def insert(root: Node, key: bytes, value: object) -> None:
    """Stores `value`, which may not be None, under `key`; an earlier value of the key is replaced."""
    node, done = root, 0
    while True:
        if not key.startswith(node.path, done):
            split = shared_bytes(node.path, key[done:done + len(node.path)])
            lower = Node(node.path[split:], node.value)
            lower.below = node.below
            node.path, node.value, node.below = node.path[:split], None, Listed()
            node.below.put(lower.path[0], lower)
        done += len(node.path)
        if done == len(key):
            node.value = value
            return
        child = node.below.get(key[done])
        if child is None:
            node.below = node.below.put(key[done], Node(key[done:], value))
            return
        node = child


def leaves_first(root: Node) -> Iterator[tuple[Node, int]]:
    """Every node after all nodes below it, children in key order, with the length of the key that leads to it."""
    waiting = [(root, len(root.path), iter(root.below))]
    while waiting:
        node, length, below = waiting[-1]
        child = next(below, None)
        if child is None:
            waiting.pop()
            yield node, length
        else:
            waiting.append((child, length + len(child.path), iter(child.below)))
