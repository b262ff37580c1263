"""Probabilistic automata learnt from example strings by merging states of their prefix tree."""

from __future__ import annotations

import math
from collections import deque

import numpy as np


class Automaton:
    """Log-probabilities of symbols, of ending, and the next state, by state; the last state is
    where strings go that leave the learnt paths: every symbol is equally likely there."""

    def __init__(self, log_symbol: np.ndarray, log_end: np.ndarray, to: np.ndarray):
        self.log_symbol, self.log_end, self.to = log_symbol, log_end, to

    def score(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log-probability of each string ``symbols[start:end]``, all read in step."""
        total, state = np.zeros(len(starts)), np.zeros(len(starts), dtype=np.int64)
        order = np.argsort(starts - ends, kind="stable")  # longest first, so those still read are a prefix
        starts, lengths = starts[order], (ends - starts)[order]
        for k in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -k))
            symbol = symbols[starts[:n] + k]
            total[:n] += self.log_symbol[state[:n], symbol]
            state[:n] = self.to[state[:n], symbol]
        out = np.empty(len(starts))
        out[order] = total + self.log_end[state]
        return out


class _Tree:
    """The prefix tree of the examples: per node how many examples pass, end and take each branch."""

    def __init__(self, strings: list[np.ndarray]):
        self.seen, self.ended, self.branch, self.to = [0], [0], [{}], [{}]
        for string in strings:
            node = 0
            self.seen[0] += 1
            for symbol in string.tolist():
                if symbol not in self.to[node]:
                    self.to[node][symbol] = len(self.seen)
                    self.seen.append(0)
                    self.ended.append(0)
                    self.branch.append({})
                    self.to.append({})
                self.branch[node][symbol] = self.branch[node].get(symbol, 0) + 1
                node = self.to[node][symbol]
                self.seen[node] += 1
            self.ended[node] += 1

    def alike(self, a: int, b: int, bound: float) -> bool:
        """Whether a and the subtree b differ no more than chance allows (Hoeffding), all the way down."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            m, n = self.seen[a], self.seen[b]
            most = bound * (1 / math.sqrt(m) + 1 / math.sqrt(n))
            if abs(self.ended[a] / m - self.ended[b] / n) > most:
                return False
            for symbol in {**self.branch[a], **self.branch[b]}:
                if abs(self.branch[a].get(symbol, 0) / m - self.branch[b].get(symbol, 0) / n) > most:
                    return False
                if symbol in self.to[a] and symbol in self.to[b]:
                    todo.append((self.to[a][symbol], self.to[b][symbol]))
        return True

    def fold(self, a: int, b: int) -> None:
        """Add the subtree b to a."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.seen[a] += self.seen[b]
            self.ended[a] += self.ended[b]
            for symbol, count in self.branch[b].items():
                self.branch[a][symbol] = self.branch[a].get(symbol, 0) + count
                if symbol in self.to[a]:
                    todo.append((self.to[a][symbol], self.to[b][symbol]))
                else:
                    self.to[a][symbol] = self.to[b][symbol]


def infer(strings: list[np.ndarray], symbols: int, alpha: float = 0.01, smoothing: float = 0.05) -> Automaton:
    """Learn an automaton over ``symbols`` symbols from examples (arrays of symbols).

    States are kept in the order found from the root; each new one is merged into the first kept
    state whose statistics it agrees with, at significance ``alpha``, or else kept."""
    tree, bound = _Tree(strings), math.sqrt(0.5 * math.log(2 / alpha))
    kept, waiting = [0], deque((0, s) for s in sorted(tree.to[0]))
    known = {0}
    while waiting:
        parent, symbol = waiting.popleft()
        node = tree.to[parent][symbol]
        if node in known:
            continue
        same = next((k for k in kept if tree.alike(k, node, bound)), None)
        if same is None:
            kept.append(node)
            known.add(node)
            waiting.extend((node, s) for s in sorted(tree.to[node]))
        else:
            tree.to[parent][symbol] = same
            tree.fold(same, node)
            waiting.extend((k, s) for k in kept for s in sorted(tree.to[k]) if tree.to[k][s] not in known)
    number = {node: i for i, node in enumerate(kept)}
    out = len(kept)
    log_symbol = np.full((out + 1, symbols), -math.log(symbols + 1))
    log_end, to = np.full(out + 1, -math.log(symbols + 1)), np.full((out + 1, symbols), out)
    for node, i in number.items():
        total = tree.seen[node] + smoothing * (symbols + 1)
        log_end[i] = math.log((tree.ended[node] + smoothing) / total)
        for symbol in range(symbols):
            log_symbol[i, symbol] = math.log((tree.branch[node].get(symbol, 0) + smoothing) / total)
            to[i, symbol] = number[tree.to[node][symbol]] if symbol in tree.to[node] else out
    return Automaton(log_symbol, log_end, to)
