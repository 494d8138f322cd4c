"""One minimal automaton over bytes for many patterns.

Patterns become a non-deterministic automaton, subset construction makes it
deterministic and partition refinement minimises it. Supported syntax: literals,
``\\`` escapes of punctuation and ``\\xHH``, classes ``[...]``, groups, ``|``, ``?``, ``*``,
``+``, ``{n}`` and ``{n,}``. Patterns match bytes, so they hold ASCII only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field


@dataclass
class Nfa:
    """States with empty moves and moves on sets of bytes."""

    empty: list[list[int]] = field(default_factory=list)
    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1


# A pattern is a tree of tuples: ("set", bytes), ("cat", a, b), ("or", a, b), ("star", a), ("nil",)
TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]])+\]|\{\d+,?\}|.", re.S)


def byte_of(text: str) -> int:
    return int(text[2:], 16) if text.startswith("\\x") else ord(text[-1])


def parse(pattern: str, ignore_case: bool = False) -> tuple:
    """The tree of a pattern."""
    tokens = TOKEN.findall(pattern)

    def chars(found: set[int]) -> tuple:
        if ignore_case:
            found |= {ord(chr(b).swapcase()) for b in found if chr(b).isalpha()}
        return ("set", frozenset(found))

    def class_of(text: str) -> tuple:
        items = re.findall(r"(\\x..|\\.|.)(?:-(\\x..|\\.|[^-]))?", text[1:-1], re.S)
        return chars({b for low, high in items
                      for b in range(byte_of(low), byte_of(high or low) + 1)})

    def repeated(tree: tuple, mark: str) -> tuple:
        if mark == "?":
            return ("or", tree, ("nil",))
        least = {"*": 0, "+": 1}.get(mark)
        if least is None:
            least = int(mark.strip("{,}"))
        out: tuple = ("nil",) if mark[-2:-1].isdigit() else ("star", tree)
        for _ in range(least):
            out = ("cat", tree, out)
        return out

    def sequence() -> tuple:
        out: tuple = ("nil",)
        while tokens and tokens[0] not in ("|", ")"):
            token = tokens.pop(0)
            if token == "(":
                tree = choice()
                tokens.pop(0)
            else:
                tree = class_of(token) if len(token) > 2 and token[0] == "[" \
                    else chars({byte_of(token)})
            while tokens and (tokens[0] in ("?", "*", "+") or len(tokens[0]) > 2
                              and tokens[0][0] == "{"):
                tree = repeated(tree, tokens.pop(0))
            out = ("cat", out, tree)
        return out

    def choice() -> tuple:
        out = sequence()
        while tokens and tokens[0] == "|":
            tokens.pop(0)
            out = ("or", out, sequence())
        return out

    return choice()


def mirrored(tree: tuple) -> tuple:
    """The tree that matches every match of ``tree`` written backwards."""
    if tree[0] == "set":
        return tree
    parts = [mirrored(t) for t in tree[1:]]
    return (tree[0], *(reversed(parts) if tree[0] == "cat" else parts))


def build(nfa: Nfa, tree: tuple, start: int) -> int:
    """Add ``tree`` to the automaton from ``start``; returns its last state."""
    kind = tree[0]
    if kind == "cat":
        return build(nfa, tree[2], build(nfa, tree[1], start))
    end = nfa.state()
    if kind == "set":
        nfa.moves[start].append((tree[1], end))
    elif kind == "nil":
        nfa.empty[start].append(end)
    elif kind == "or":
        for part in tree[1:]:
            nfa.empty[build(nfa, part, start_of(nfa, start))].append(end)
    else:
        loop = start_of(nfa, start)
        nfa.empty[build(nfa, tree[1], loop)].append(loop)
        nfa.empty[loop].append(end)
    return end


def start_of(nfa: Nfa, before: int) -> int:
    state = nfa.state()
    nfa.empty[before].append(state)
    return state


@dataclass
class Dfa:
    """Flat transitions: the next state is ``table[state + byte]``, states step by 256.

    States below ``first_silent`` end a match of the patterns in ``accepts[state]``.
    """

    table: list[int]
    start: int
    first_silent: int
    accepts: dict[int, tuple[int, ...]]


def compile_trees(trees: list[tuple], anywhere: bool) -> Dfa:
    """The minimal automaton of all trees; ``anywhere`` lets matches begin at any byte."""
    nfa = Nfa()
    root = nfa.state()
    ends = {build(nfa, tree, start_of(nfa, root)): i for i, tree in enumerate(trees)}

    def closed(states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for after in nfa.empty[todo.pop()]:
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return frozenset(states)

    # Bytes that no pattern tells apart share one column during construction.
    sets = {s for moves in nfa.moves for s, _ in moves}
    column_of: dict[tuple, int] = {}
    columns = [column_of.setdefault(tuple(b in s for s in sets), len(column_of))
               for b in range(256)]
    samples = [columns.index(c) for c in range(len(column_of))]

    # Subset construction.
    first = closed({root})
    number, rows, todo = {first: 0}, [], [first]
    for states in todo:
        row = []
        for byte in samples:
            reached = {to for s in states for group, to in nfa.moves[s] if byte in group}
            after = closed(reached | ({root} if anywhere else set()))
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        rows.append(row)
    marks = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]

    # Minimisation: split blocks until all states of a block move to the same blocks.
    block, count = marks, 0
    while True:
        ids: dict[tuple, int] = {}
        block = [ids.setdefault((block[i], *(block[to] for to in row)), len(ids))
                 for i, row in enumerate(rows)]
        if len(ids) == count:
            break
        count = len(ids)
    member = {b: i for i, b in enumerate(block)}
    order = sorted(member, key=lambda b: (not marks[member[b]], b))
    place = {b: 256 * k for k, b in enumerate(order)}
    table = [place[block[rows[member[b]][c]]] for b in order for c in columns]
    accepts = {place[b]: marks[member[b]] for b in order if marks[member[b]]}
    return Dfa(table, place[block[0]], 256 * len(accepts), accepts)
