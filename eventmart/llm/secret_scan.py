"""Secrets in texts, found by one automaton for all rules.

The rules' regular expressions are turned into one graph, whose edges are followed
backwards. Subset construction and minimisation make a transition array of it, which is
read in one pass from the last byte to the first and marks every place where a match of
some rule begins. From there the rule's own expression gives the end of the match.

A pass is split into lanes that advance together. A lane first assumes that nothing is
open where it begins; lanes for which that was wrong are read again until all agree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value

TEXT_END = 0xFF  # a byte that no UTF-8 text holds stands between texts
LANES = 4096
CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` matches its text, whose last group (or all of it) has ``least`` characters or more."""
    kind: str
    pattern: str
    least: int


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    # Tokens of code hosts, chat, payment and cloud services, signed web tokens and private keys.
    Rule("host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("cloud", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
)


class _Graph:
    """The rules as one graph with its edges turned round: ``steps[node]`` holds (bytes, earlier node), ``free[node]`` nodes reached without a byte."""

    def __init__(self):
        self.steps, self.free, self.size = defaultdict(list), defaultdict(list), 0

    def node(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, tokens, start: int, fold: bool = False) -> int:
        """Append parsed ``tokens`` behind node ``start`` and return the node behind them."""
        for kind, value in tokens:
            if kind in (op.LITERAL, op.IN):
                ranges = [(kind, value)] if kind is op.LITERAL else value
                chosen = set()
                for k, v in ranges:
                    if k not in (op.LITERAL, op.RANGE):
                        raise ValueError(f"rules may hold characters, ranges, groups, choices and repeats, not {k}")
                    chosen.update([v] if k is op.LITERAL else range(v[0], v[1] + 1))
                if fold:
                    chosen |= {ord(f(chr(c))) for c in chosen if chr(c).isalpha() for f in (str.lower, str.upper)}
                if max(chosen) > 127:
                    raise ValueError("rules may only name ASCII characters")
                end = self.node()
                self.steps[end].append((frozenset(chosen), start))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, fold or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.node()
                for choice in value[1]:
                    self.free[end].append(self.add(choice, start, fold))
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                end = start
                for _ in range(least):
                    end = self.add(inner, end, fold)
                if most is op.MAXREPEAT:
                    again = self.node()
                    self.free[again].append(end)
                    self.free[again].append(self.add(inner, again, fold))
                    end = again
                for _ in range(0 if most is op.MAXREPEAT else most - least):
                    after = self.node()
                    self.free[after] += [end, self.add(inner, end, fold)]
                    end = after
            else:
                raise ValueError(f"rules may hold characters, ranges, groups, choices and repeats, not {kind}")
            start = end
        return start

    def closure(self, nodes) -> frozenset:
        found, open_ = set(nodes), list(nodes)
        while open_:
            for other in self.free[open_.pop()]:
                if other not in found:
                    found.add(other)
                    open_.append(other)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``classes`` maps bytes to columns of ``steps`` (state x class -> state); ``begins`` holds a bit per rule for each state."""
    classes: np.ndarray
    steps: np.ndarray
    begins: np.ndarray


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """One minimal automaton that reads texts backwards and marks where matches of the rules begin."""
    graph, first, last = _Graph(), {}, []
    for bit, rule in enumerate(rules):
        start = graph.node()
        first[start] = 1 << bit
        last.append(graph.add(_parser.parse(rule.pattern), start))

    # Bytes that all rules treat alike share a class.
    sets = sorted({s for edges in graph.steps.values() for s, _ in edges}, key=sorted)
    alike = defaultdict(list)
    for byte in range(256):
        alike[tuple(byte in s for s in sets)].append(byte)
    classes = np.zeros(256, np.uint8)
    for i, members in enumerate(alike.values()):
        classes[members] = i

    idle = graph.closure(last)  # a match may end at any byte
    states, order, steps = {idle: 0}, [idle], []
    for state in order:  # grows while it is read
        row = []
        for members in alike.values():
            after = graph.closure({to for node in state for s, to in graph.steps[node] if members[0] in s}) | idle
            if after not in states:
                states[after] = len(order)
                order.append(after)
            row.append(states[after])
        steps.append(row)
    steps = np.array(steps)
    begins = np.array([sum(first.get(node, 0) for node in state) for state in order])

    # States are the same unless they mark different rules or lead to different states.
    groups, count = np.unique(begins, return_inverse=True)[1], 0
    while groups.max() + 1 > count:
        count = groups.max() + 1
        groups = np.unique(np.column_stack([groups, groups[steps]]), axis=0, return_inverse=True)[1].ravel()
    keep = np.unique(groups, return_index=True)[1]
    order = np.argsort(keep)  # the idle state comes first
    rank = np.argsort(order)
    return Automaton(classes, rank[groups[steps[keep[order]]]].astype(np.int32), begins[keep[order]])


def match_starts(data: np.ndarray, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``data`` where matches begin, in order, and the rules' bits there."""
    width = automaton.steps.shape[1]
    steps = (automaton.steps * width).ravel()
    length = max(1, -(-len(data) // LANES))
    lanes = -(-len(data) // length)
    # Lane 0 holds the end of the data; each lane is read from its end to its beginning.
    padded = np.full(lanes * length, automaton.classes[TEXT_END], np.uint8)
    padded[: len(data)] = automaton.classes[data[::-1]]
    columns = np.ascontiguousarray(padded.reshape(lanes, length).T)
    begins = np.repeat(automaton.begins, width)  # states are kept as offsets into ``steps``
    marking = begins != 0
    seen = np.zeros((length, lanes), np.int32)
    assumed, ends, again = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32), np.arange(lanes)
    while len(again):
        state = assumed[again]
        whole = len(again) == lanes
        for i in range(length):
            state = steps[state + (columns[i] if whole else columns[i, again])]
            if whole:
                seen[i] = state
            else:
                seen[i, again] = state
        ends[again] = state
        true = np.concatenate(([0], ends[:-1])).astype(np.int32)
        again = np.flatnonzero(true != assumed)
        assumed = true
    at = np.flatnonzero(marking[seen].T)
    return (len(data) - 1 - at)[::-1], begins[seen.T.ravel()[at]][::-1]


def _spans(rules: tuple[Rule, ...], automaton: Automaton):
    patterns = [re.compile(rule.pattern.encode()) for rule in rules]

    def scan(texts: list[bytes]):
        """Yield (text, start, end, rule), all in bytes, for the matches in ``texts`` that are long enough."""
        joined = bytes([TEXT_END]).join(texts)
        at, bits = match_starts(np.frombuffer(joined, np.uint8), automaton)
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        for number, pattern in enumerate(patterns):
            free = 0
            for start in at[bits >> number & 1 == 1].tolist():
                if start < free:
                    continue  # inside the match before
                match = pattern.match(joined, start)
                free = match.end()
                if len(match[match.lastindex or 0]) >= rules[number].least:
                    text = int(np.searchsorted(bounds, start, "right")) - 1
                    yield text, start - int(bounds[text]), free - int(bounds[text]), number

    def run(batches):
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"].to_pylist()]
            spans, row = [[] for _ in texts], 0
            while row < len(texts):
                end, held = row, 0
                while end < len(texts) and (end == row or held + len(texts[end]) <= CHUNK_BYTES):
                    held += len(texts[end])
                    end += 1
                for text, start, stop, number in scan(texts[row:end]):
                    spans[row + text].append((start, number, stop))
                row = end
            out = []
            for text, found in zip(texts, spans):
                characters = None
                if found and not text.isascii():
                    characters = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
                place = (lambda x: x) if characters is None else (lambda x: int(characters[x]))
                out.append([{"kind": rules[number].kind, "start": place(start), "end": place(stop)} for start, number, stop in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, SPANS)], ["id", "spans"])
    return run


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets in every text: id and spans, an array of (kind, start, end) in characters, end exclusive.

    Matches of one rule don't overlap: the leftmost counts and reaches as far as it can.
    Spans are ordered by start, then by the order of ``rules``. Every row gives one row;
    null and empty texts have no spans. Other columns are not read. Texts are scanned
    whole, in memory that grows with the longest text of a batch.
    """
    id_type = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_spans(rules, compile_rules(rules)), f"id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint>>")


ship_by_value(__name__)
