"""An adaptive radix tree over byte strings."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

#: Children of a small node at most, and of one with an index; larger ones have a place for every byte.
SMALL, INDEXED = 16, 48


class RadixNode:
    """The bytes that lead here from the parent, what ends here, and the children by their first byte.

    Few children lie beside a list of their bytes, more of them behind an index of 256 bytes, and many in a table of
    256 places. ``value`` is None where no string ends.
    """

    __slots__ = ("children", "index", "path", "value")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value = path, value
        self.index, self.children = bytearray(), []

    def _slot(self, byte: int) -> int:
        if len(self.children) <= SMALL:
            return self.index.find(byte)
        return self.index[byte] - 1 if len(self.children) <= INDEXED else byte

    def child(self, byte: int) -> RadixNode | None:
        """The child whose path begins with a byte."""
        slot = self._slot(byte)
        return None if slot < 0 else self.children[slot]

    def replace(self, child: RadixNode) -> None:
        """Put a child in the place of the one that begins with the same byte."""
        self.children[self._slot(child.path[0])] = child

    def add(self, child: RadixNode) -> None:
        """Add a child that begins with a new byte; the layout grows when it is full."""
        byte, n = child.path[0], len(self.children)
        if n > INDEXED:
            self.children[byte] = child
        elif n == INDEXED:
            table: list[RadixNode | None] = [None] * 256
            for other in [*self.children, child]:
                table[other.path[0]] = other
            self.index, self.children = bytearray(), table
        else:
            self.children.append(child)
            if n < SMALL:
                self.index.append(byte)
            elif n == SMALL:
                self.index = bytearray(256)
                for slot, other in enumerate(self.children):
                    self.index[other.path[0]] = slot + 1
            else:
                self.index[byte] = n + 1

    def ordered(self) -> list[RadixNode]:
        """The children in the order of their bytes."""
        return sorted((c for c in self.children if c is not None), key=lambda c: c.path)


class RadixTree:
    """Strings with a value each; a path without branches is one node."""

    def __init__(self):
        self.root = RadixNode(b"")

    def insert(self, key: bytes, value: object) -> None:
        """Add a string, or give it another value."""
        node, at = self.root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                node.add(RadixNode(key[at:], value))
                return
            path = child.path
            if not key.startswith(path, at):  # branch off inside the path
                path = commonprefix([path, key[at:at + len(path)]])
                upper = RadixNode(path)
                child.path = child.path[len(path):]
                upper.add(child)
                node.replace(upper)
                child = upper
            node, at = child, at + len(path)
        node.value = value

    def walk(self) -> Iterator[tuple[RadixNode, bool]]:
        """Each node when it is entered (True) and when it is left (False), in the order of the strings."""
        stack = [(self.root, True)]
        while stack:
            node, entered = stack.pop()
            yield node, entered
            if entered:
                stack.append((node, False))
                stack += [(child, True) for child in reversed(node.ordered())]
