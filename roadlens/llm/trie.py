"""A compressed radix trie over byte strings whose subtrees can move to disk."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator
from typing import Any


class _Node:
    __slots__ = ("label", "children", "entry")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.entry: tuple[Any, int] | None = None


def _shared_length(text: bytes, at: int, label: bytes) -> int:
    """How many leading bytes of ``label`` stand in ``text`` from position ``at``."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if text[at + low:at + mid] == label[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class PatriciaTrie:
    """Maps whole byte strings to values; equal strings meet in one terminal node.

    ``merge(old, new)`` combines the values of equal strings.  ``weight`` bytes count
    against ``memory_limit``; beyond it the heaviest subtree (texts that share their first
    ``depth + 1`` bytes) moves to a temporary file of this process, and later strings of
    that subtree go straight to the file.  ``items`` then loads one file at a time into a
    trie of its own, which can spill again below the bytes that all its texts share.
    """

    def __init__(self, merge: Callable[[Any, Any], Any], memory_limit: int = 256 << 20, depth: int = 0):
        self.merge, self.memory_limit, self.depth = merge, memory_limit, depth
        self.root = _Node(b"")
        self.held = 0
        self.weights: dict[bytes, int] = {}
        self.files: dict[bytes, Any] = {}
        self.shared: dict[bytes, bytes] = {}

    def insert(self, text: bytes, value: Any, weight: int = 0) -> None:
        subtree = text[:self.depth + 1]
        if subtree in self.files:
            self._write(subtree, text, value, weight)
        elif self._insert(text, (value, weight)):
            size = len(text) + weight + 200
            self.weights[subtree] = self.weights.get(subtree, 0) + size
            self.held += size
            while self.held > self.memory_limit and self._spill():
                pass

    def _insert(self, text: bytes, entry: tuple[Any, int]) -> bool:
        """Whether the text is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                at = len(text)
            else:
                shared = _shared_length(text, at, child.label)
                at += shared
                if shared < len(child.label):
                    fork = _Node(child.label[:shared])
                    child.label = child.label[shared:]
                    fork.children[child.label[0]] = child
                    node.children[fork.label[0]] = child = fork
            node = child
        new = node.entry is None
        node.entry = entry if new else (self.merge(node.entry[0], entry[0]), node.entry[1])
        return new

    def _walk(self) -> Iterator[tuple[bytes, tuple[Any, int]]]:
        stack = [(self.root, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.entry is not None:
                yield text, node.entry
            stack.extend((child, text) for child in node.children.values())

    def _write(self, subtree: bytes, text: bytes, value: Any, weight: int) -> None:
        prefix = self.shared.get(subtree, text)
        self.shared[subtree] = prefix[:_shared_length(text, 0, prefix)]
        pickle.dump((text, value, weight), self.files[subtree])

    def _spill(self) -> bool:
        """Move the heaviest subtree to a file; false if only the text that ends here is left."""
        heaviest = max((key for key in self.weights if len(key) > self.depth), key=self.weights.get, default=None)
        if heaviest is None:
            return False
        self.files[heaviest] = tempfile.TemporaryFile()
        kept = PatriciaTrie(self.merge)
        for text, entry in self._walk():
            if text[:self.depth + 1] == heaviest:
                self._write(heaviest, text, *entry)
            else:
                kept._insert(text, entry)
        self.root = kept.root
        self.held -= self.weights.pop(heaviest)
        return True

    def items(self) -> Iterator[tuple[bytes, Any]]:
        """Each text with its merged value, spilled subtrees last; empties the trie."""
        for text, (value, _) in self._walk():
            yield text, value
        self.root, self.weights, self.held = _Node(b""), {}, 0
        for subtree, file in self.files.items():
            file.seek(0)
            below = PatriciaTrie(self.merge, self.memory_limit, len(self.shared[subtree]))
            while True:
                try:
                    below.insert(*pickle.load(file))
                except EOFError:
                    break
            file.close()
            yield from below.items()
        self.files = {}
