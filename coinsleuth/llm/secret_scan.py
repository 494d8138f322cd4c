"""Finding credentials in texts with one automaton for all rules.

All rules are compiled together; a text's bytes pass through the automaton once. It
reports where matches end. A second automaton, of the mirrored rule, walks back over
the match alone to find where it starts. A rule's repeated last part ends a match at
each of its bytes in a row, so the longest match ends with the row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from coinsleuth.llm.automaton import compile_trees, mirrored, parse
from coinsleuth.llm.columns import with_python_columns


@dataclass(frozen=True)
class Rule:
    """A pattern whose end repeats; matches with fewer than ``least`` ends in a row are dropped.

    Lengths belong in ``least``: counted repeats of several rules multiply the states.

    No other match of the rule may begin between a match's start and its first end.

    ``rest`` is a regular expression for what follows a match and belongs to it. It is tried
    at matches alone, so it adds no states.
    """

    name: str
    pattern: str
    least: int = 1
    ignore_case: bool = False
    rest: str = ""


ASSIGNMENT = Rule(
    "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"""[A-Za-z0-9+/_.=-]+""", least=6, ignore_case=True)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", least=16)
# The first end comes after six characters, so that ordinary words seldom report one.
HEX_KEY = Rule("hex", r"[0-9a-f]{6,}", least=19)
# A key reaches to its END line, however its lines are broken or quoted. Without one, it is
# the lines of base64 that follow, with the last, shorter one if the text ends there.
KEY_BODY = (
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info): ?[^\s\\]++)*+"
    r"(?:(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]++(?=\s*\Z))?)?")
RULES = (
    ASSIGNMENT,
    ACCESS_KEY,
    HEX_KEY,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=36),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=10),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", rest=KEY_BODY),
)


class Scanner:
    """All rules compiled for scanning."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        trees = [parse(r.pattern, r.ignore_case) for r in rules]
        self.forward = compile_trees(trees, anywhere=True)
        self.alone = [compile_trees([t], anywhere=True) for t in trees]
        self.rest = [re.compile(r.rest.encode()) for r in rules]
        self.backward = [compile_trees([mirrored(t)], anywhere=False) for t in trees]

    def start_of(self, rule: int, data: bytes, end: int, floor: int) -> int | None:
        """Where the longest match of a rule that ends at ``end`` starts, at ``floor`` or later."""
        dfa = self.backward[rule]
        dead = dfa.table[dfa.start]  # no match ends with a zero byte
        state, found = dfa.start, None
        for i in range(end - 1, floor - 1, -1):
            state = dfa.table[state + data[i]]
            if state < dfa.first_silent:
                found = i
            elif state == dead:
                break
        return found

    def first_end(self, rule: int, data: bytes, floor: int, last: int) -> int | None:
        """The first end of a match that starts at ``floor`` or later and ends by ``last``."""
        dfa = self.alone[rule]
        state = dfa.start
        for i in range(floor, last):
            state = dfa.table[state + data[i]]
            if state < dfa.first_silent:
                return i + 1
        return None

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of all matches in code points, by start, then rule."""
        data = text.encode()
        table, silent = self.forward.table, self.forward.first_silent
        accepts, state = self.forward.accepts, self.forward.start
        # Per rule: the first and last end of the open match, and the end of the one before.
        opened: dict[int, list[int]] = {}
        floor = [0] * len(self.rules)
        found = []

        def close(rule: int) -> None:
            first, last = opened.pop(rule)
            start = self.start_of(rule, data, first, floor[rule])
            if start is None:  # it began inside the match before; another may begin later
                first = self.first_end(rule, data, floor[rule], last)
                start = first and self.start_of(rule, data, first, floor[rule])
            if start is not None:
                floor[rule] = last
                if last - first + 1 >= self.rules[rule].least:
                    if rest := self.rest[rule].match(data, last):
                        floor[rule] = last = rest.end()
                    found.append((start, rule, last))

        for i, byte in enumerate(data, 1):
            state = table[state + byte]
            if state < silent:
                for rule in accepts[state]:
                    if rule in opened and opened[rule][1] == i - 1:
                        opened[rule][1] = i
                    else:
                        if rule in opened:
                            close(rule)
                        opened[rule] = [i, i]
        for rule in list(opened):
            close(rule)
        if not text.isascii():
            cuts = sorted({x for start, _, end in found for x in (start, end)})
            at, points = 0, {}
            for before, cut in zip([0, *cuts], cuts):
                at += len(data[before:cut].decode())
                points[cut] = at
            found = [(points[start], rule, points[end]) for start, rule, end in found]
        return sorted(found)


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))
ARROW_SPANS = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
REDACTED = "[REDACTED]"


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each run of overlapping spans replaced by a mark."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                 redact: bool = False) -> DataFrame:
    """``df`` plus ``secrets``: an array of (kind, start, end) over each whole text.

    Offsets count code points, the end is exclusive; spans are ordered by start, then by
    the order of the rules. Null and empty texts have none. With ``redact`` the text
    column comes back with the spans replaced. A column named ``secrets`` is replaced.
    """
    names = [r.name for r in rules]

    scanner = Scanner(rules)

    def make():
        def compute(texts):
            spans = [scanner.scan(t) if t else [] for t in texts]
            made = [pa.array([[{"kind": names[k], "start": s, "end": e} for s, k, e in found]
                              for found in spans], ARROW_SPANS)]
            if redact:
                made.append(pa.array([t and redacted(t, found) for t, found in zip(texts, spans)],
                                     pa.string()))
            return made
        return compute

    fields = [T.StructField("secrets", SPANS)]
    if redact:
        fields.append(T.StructField(text, T.StringType()))
    return with_python_columns(df, text, fields, make)
