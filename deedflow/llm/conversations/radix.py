"""An adaptive radix tree over byte strings.

Each node branches on one byte and uses the smallest of four layouts that fits its children. Path compression merges
non-branching bytes into the edge above a node (Leis, Kemper and Neumann, "The Adaptive Radix Tree: ARTful Indexing
for Main-Memory Databases", 2013).
"""

from bisect import bisect_left
from collections.abc import Iterable


class Node:
    """The tree node for the prefix ``key[:depth]``.

    ``least`` is the minimum value in its subtree, and ``ends`` holds the values whose keys terminate at this node.
    """

    __slots__ = ("key", "depth", "least", "ends", "layout")

    def __init__(self, key: bytes, depth: int, least: int):
        self.key = key
        self.depth = depth
        self.least = least
        self.ends: list[int] = []
        self.layout: Node4 | Node48 | Node256 | None = None

    def children(self) -> list["Node"]:
        """Return the direct children in key order."""
        return [child for _, child in self.layout.items()] if self.layout else []

    def attach(self, child: "Node") -> None:
        """Insert a child or replace the one with the same key byte, growing the layout if it is full."""
        self.layout = (self.layout or Node4()).put(child.key[self.depth], child)


Entries = Iterable[tuple[int, Node]]


class Node256:
    """A layout with one child slot per byte value."""

    __slots__ = ("slots",)

    def __init__(self, entries: Entries):
        self.slots: list[Node | None] = [None] * 256
        for byte, child in entries:
            self.put(byte, child)

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, byte: int, child: Node) -> "Node256":
        self.slots[byte] = child
        return self

    def items(self) -> Entries:
        return ((byte, child) for byte, child in enumerate(self.slots) if child)


class Node48:
    """A layout with up to 48 child slots and a table mapping each byte value to its 1-based slot index."""

    __slots__ = ("numbers", "slots")
    capacity = 48

    def __init__(self, entries: Entries):
        self.numbers, self.slots = bytearray(256), [None]
        for byte, child in entries:
            self.put(byte, child)

    def get(self, byte: int) -> Node | None:
        return self.slots[self.numbers[byte]]

    def put(self, byte: int, child: Node) -> "Node48 | Node256":
        if self.numbers[byte]:
            self.slots[self.numbers[byte]] = child
        elif len(self.slots) > self.capacity:
            return Node256(self.items()).put(byte, child)
        else:
            self.numbers[byte] = len(self.slots)
            self.slots.append(child)
        return self

    def items(self) -> Entries:
        return (
            (byte, self.slots[slot_index])
            for byte, slot_index in enumerate(self.numbers)
            if slot_index
        )


class Node16:
    """A layout with up to 16 sorted key bytes and a parallel list of child slots."""

    __slots__ = ("bytes", "slots")
    capacity, larger = 16, Node48

    def __init__(self, entries: Entries = ()):
        self.bytes, self.slots = bytearray(), []
        for byte, child in entries:
            self.put(byte, child)

    def get(self, byte: int) -> Node | None:
        index = self.bytes.find(byte)
        return self.slots[index] if index >= 0 else None

    def put(self, byte: int, child: Node) -> "Node16 | Node48":
        index = bisect_left(self.bytes, byte)
        if byte in self.bytes:
            self.slots[index] = child
        elif len(self.slots) == self.capacity:
            return self.larger(self.items()).put(byte, child)
        else:
            self.bytes.insert(index, byte)
            self.slots.insert(index, child)
        return self

    def items(self) -> Entries:
        return zip(self.bytes, self.slots)


class Node4(Node16):
    """The initial layout, with up to 4 children."""

    __slots__ = ()
    capacity, larger = 4, Node16


def build_radix_tree(entries: Iterable[tuple[bytes, int]]) -> Node:
    """Build a tree from one or more ``(key, value)`` pairs and return its root.

    Keys may be duplicated, empty or prefixes of other keys.
    """
    root = None
    for key, value in entries:
        root = root or Node(b"", 0, value)
        _insert(root, key, value)
    return root


def _insert(node: Node, key: bytes, value: int) -> None:
    while True:
        node.least = min(node.least, value)
        if node.depth == len(key):
            node.ends.append(value)
            return
        child = node.layout and node.layout.get(key[node.depth])
        if not child:
            child = Node(key, len(key), value)
            node.attach(child)
        elif (
            split_depth := _first_mismatch(key, child.key, node.depth, child.depth)
        ) < child.depth:
            split_node = Node(key, split_depth, child.least)
            split_node.attach(child)
            node.attach(split_node)
            child = split_node
        node = child


def _first_mismatch(key: bytes, other_key: bytes, start: int, stop: int) -> int:
    """Return the first index from ``start`` where ``key`` ends or differs from ``other_key``, capped at ``stop``."""
    stop = min(stop, len(key))
    diff_bits = int.from_bytes(key[start:stop]) ^ int.from_bytes(other_key[start:stop])
    return stop - (diff_bits.bit_length() + 7) // 8
