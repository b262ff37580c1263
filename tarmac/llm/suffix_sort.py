"""Deep-shallow sorting of byte strings: multikey quicksort while strings differ early, blind tries
for the groups that go on alike."""

from __future__ import annotations

SHALLOW, CHUNK = 24, 8


def common(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the longest common prefix, known to be ``start`` at least."""
    end = min(len(a), len(b))
    while start < end and a[start:start + 64] == b[start:start + 64]:
        start += 64
    while start < end and a[start] == b[start]:
        start += 1
    return min(start, end)


class BlindTrie:
    """A trie that keeps branching depths and single bytes only; strings are looked at once each."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list | int | None = None  # a leaf (number of a string) or [depth, {byte: below}]

    @staticmethod
    def _at(string: bytes, depth: int) -> int:
        return string[depth] if depth < len(string) else -1

    def add(self, number: int) -> None:
        string, node = self.strings[number], self.root
        if node is None:
            self.root = number
            return
        while isinstance(node, list):  # blindly, to any leaf that might be nearest
            node = node[1].get(self._at(string, node[0]), next(iter(node[1].values())))
        other = self.strings[node]
        depth = common(string, other)
        if depth == len(string) == len(other):
            depth += 1  # equal strings: side by side, told apart by their numbers
        above, key, node = None, 0, self.root
        while isinstance(node, list) and node[0] < depth:
            above, key = node, self._at(string, node[0])
            node = node[1][key]
        if isinstance(node, list) and node[0] == depth:
            node[1][self._at(string, depth) if depth <= len(string) else -2 - number] = number
            return
        equal = depth > len(string)
        branch = [depth, {-1: node, -2 - number: number} if equal else {self._at(other, depth): node, self._at(string, depth): number}]
        if above is None:
            self.root = branch
        else:
            above[1][key] = branch

    def ordered(self) -> list[tuple[int, int]]:
        """The strings in order, each with the length of the prefix it shares with the one before."""
        out, todo = [], [(self.root, 0)]
        while todo:
            node, shared = todo.pop()
            if not isinstance(node, list):
                out.append((node, min(shared, len(self.strings[node]))))
                continue
            below = sorted(node[1].items())
            todo += [(child, node[0] if k else shared) for k, (_, child) in reversed(list(enumerate(below)))]
        return out


def deep_shallow_sort(strings: list[bytes]) -> list[tuple[int, int]]:
    """The numbers of the strings in order, each with the length of the prefix shared with the one before."""
    out, todo = [], [(list(range(len(strings))), 0)]
    while todo:
        group, depth = todo.pop()
        if len(group) > 1 and depth >= SHALLOW:
            trie = BlindTrie(strings)
            for number in group:
                trie.add(number)
            found = trie.ordered()
        elif len(group) > 1:
            pivot = strings[group[len(group) // 2]][depth:depth + CHUNK]
            less, same, more = [], [], []
            for number in group:
                part = strings[number][depth:depth + CHUNK]
                (less if part < pivot else more if part > pivot else same).append(number)
            todo += [(more, depth), (same, depth + CHUNK), (less, depth)]
            continue
        else:
            found = [(number, 0) for number in group]
        for k, (number, shared) in enumerate(found):
            out.append((number, shared if k else common(strings[out[-1][0]], strings[number]) if out else 0))
    return out
