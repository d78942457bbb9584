"""A Patricia trie of byte strings that can spill whole subtrees to stay within a memory budget."""

from collections.abc import Iterator

# Per-key memory overhead: the terminal node, its claims list and a share of a branch node.
_OVERHEAD_BYTES = 600


class Terminal:
    """A leaf node holding one distinct key.

    Attributes:
        owner: The smallest id seen with this key.
        copies: The number of rows with this key.
        claims: The ids still to be resolved to this key's owner.
    """

    def __init__(
        self, key: bytes, owner_id: int, copies: int, claims: list[int]
    ) -> None:
        self.key = key
        self.owner = owner_id
        self.copies = copies
        self.claims = claims
        self.size = len(key) + _OVERHEAD_BYTES


class _BranchNode:
    """An internal node whose keys diverge after ``label``. A key ending here is under ``b""``."""

    def __init__(self, label: bytes, children: dict, size: int) -> None:
        self.label = label
        self.children = children
        self.size = size


class _SpilledNode:
    """A placeholder for a spilled subtree."""

    size = 0


class PatriciaTrie:
    """A path-compressed radix trie. Keys are compared byte for byte."""

    def __init__(self) -> None:
        self._root = _BranchNode(b"", {}, 0)

    @property
    def size(self) -> int:
        """The approximate memory usage of the trie, in bytes."""
        return self._root.size

    def insert(self, terminal: Terminal) -> bool:
        """Insert a key or merge it into its duplicate. Return False if its subtree was spilled."""
        key, depth, path = terminal.key, 0, [self._root]
        while True:
            byte = key[depth : depth + 1]
            child = path[-1].children.get(byte)
            if not (
                isinstance(child, _BranchNode) and key.startswith(child.label, depth)
            ):
                break
            path.append(child)
            depth += len(child.label)

        if isinstance(child, _SpilledNode):
            return False
        if isinstance(child, Terminal) and child.key == key:
            child.owner = min(child.owner, terminal.owner)
            child.copies += terminal.copies
            child.claims += terminal.claims
            return True
        path[-1].children[byte] = (
            terminal if child is None else _create_branch(child, terminal, depth)
        )
        for branch in path:
            branch.size += terminal.size
        return True

    def spill(self) -> list[Terminal]:
        """Permanently evict a large subtree and return its terminals. Never evicts the last key."""
        path = [self._root]
        while True:
            byte, child = max(
                path[-1].children.items(), key=lambda item: (item[1].size, item[0])
            )
            if not isinstance(child, _BranchNode) or 2 * child.size <= self.size:
                break
            path.append(child)
        if child.size == self.size:
            return []
        path[-1].children[byte] = _SpilledNode()
        for branch in path:
            branch.size -= child.size
        return list(_iter_terminals(child))

    def __iter__(self) -> Iterator[Terminal]:
        return _iter_terminals(self._root)


def _create_branch(
    existing: Terminal | _BranchNode, terminal: Terminal, depth: int
) -> _BranchNode:
    """Create a branch at the first byte from ``depth`` where a subtree and a new key diverge."""
    is_branch = isinstance(existing, _BranchNode)
    existing_suffix = (
        memoryview(existing.label) if is_branch else memoryview(existing.key)[depth:]
    )
    new_suffix = memoryview(terminal.key)[depth:]
    prefix_len = _common_prefix_length(existing_suffix, new_suffix)
    if is_branch:
        existing.label = existing.label[prefix_len:]
    children = {
        bytes(existing_suffix[prefix_len : prefix_len + 1]): existing,
        bytes(new_suffix[prefix_len : prefix_len + 1]): terminal,
    }
    return _BranchNode(
        bytes(new_suffix[:prefix_len]), children, existing.size + terminal.size
    )


def _common_prefix_length(a: memoryview, b: memoryview) -> int:
    """Return the length of the common prefix, comparing chunks that double in size."""
    length, start, step = min(len(a), len(b)), 0, 16
    while start < length:
        end = min(start + step, length)
        if diff_bits := int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end]):
            return end - (diff_bits.bit_length() + 7) // 8
        start, step = end, 2 * step
    return length


def _iter_terminals(root: Terminal | _BranchNode) -> Iterator[Terminal]:
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, Terminal):
            yield node
        elif isinstance(node, _BranchNode):
            stack.extend(node.children.values())
