"""Conversations as training text, by templates that are compiled to Python closures.

A template is text with ``{{ value }}`` and the tags ``{% for turn in turns %}``,
``{% if value %}``, ``{% elif value %}``, ``{% else %}``, ``{% generation %}`` and their
ends.  Values are strings in quotes, whole numbers, ``turn.role``, ``turn.text``,
``loop.first``, ``loop.last``, ``loop.index``, with ``==``, ``!=``, ``+``, ``not``,
``and``, ``or``, parentheses and the filters ``|escape``, ``|line`` and ``|trim``.
Nothing else can be named or called, so a template cannot reach Python.

What stands between ``generation`` tags is what a model should learn to write.

Turns are read one after another and a long conversation is given out in parts of whole
turns, so memory does not grow with its length.

Cases: a null role or text is empty.  Turns with one number are ordered by role, then
text, and all are kept.  Rows without ``conv_id`` are one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.sources.tables import bound_batches

TURNS = """{% for turn in turns %}<|im_start|>{{ turn.role|line }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|escape }}{% endgeneration %}{% else %}\
{{ turn.text|escape }}{% endif %}<|im_end|>
{% endfor %}"""
# Characters after which a part of a conversation ends, at the end of a turn.
PART = 1 << 20

FORMATTED = "conv_id bigint, part int, text string, learned array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    r"""Break up control strings: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def line(text: str) -> str:
    r"""``escape``, and line ends as ``\n``, so that the result is one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unline(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS = {"escape": escape, "line": line, "trim": str.strip}
NAMES = {"turn.role", "turn.text", "loop.first", "loop.last", "loop.index"}


class Node(NamedTuple):
    """A part of a template: what it is, and its values or parts."""

    kind: str
    parts: tuple


class Syntax:
    """Reads a template into nodes."""

    TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_][\w.]*)|(==|!=|[+|()]))""")

    def __init__(self, template: str):
        self.pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
        self.at = 0

    def block(self, *ends: str) -> Node:
        """Nodes up to one of the tags ``ends``, which becomes ``self.tag``."""
        parts: list[Node] = []
        while self.at < len(self.pieces):
            piece = self.pieces[self.at]
            self.at += 1
            if piece.startswith("{{"):
                parts.append(Node("write", (self.value(piece[2:-2]),)))
            elif not piece.startswith("{%"):
                parts += [Node("write", (Node("is", (piece,)),))] if piece else []
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    self.tag, self.rest = word, rest
                    return Node("all", tuple(parts))
                parts.append(self.statement(word, rest))
        if ends:
            raise ValueError(f"a template ends without {' or '.join(ends)}")
        return Node("all", tuple(parts))

    def statement(self, word: str, rest: str) -> Node:
        if word == "for" and rest.split() == ["turn", "in", "turns"]:
            return Node("for", (self.block("endfor"),))
        if word == "generation":
            return Node("generation", (self.block("endgeneration"),))
        if word == "if":
            test, then = self.value(rest), self.block("elif", "else", "endif")
            if self.tag == "elif":
                return Node("if", (test, then, self.statement("if", self.rest)))
            return Node("if", (test, then, self.block("endif") if self.tag == "else" else Node("all", ())))
        raise ValueError(f"a template cannot have {word!r} here")

    def value(self, source: str) -> Node:
        self.tokens, end = [], 0
        while source[end:].strip():
            match = self.TOKEN.match(source, end)
            if not match:
                raise ValueError(f"a template cannot have {source[end:]!r}")
            self.tokens.append(match[0].strip())
            end = match.end()
        node = self.either()
        if self.tokens:
            raise ValueError(f"a template cannot have {self.tokens[0]!r} here")
        return node

    def take(self, *words: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in words else None

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.equal()
        while self.take("and"):
            node = Node("and", (node, self.equal()))
        return node

    def equal(self) -> Node:
        if self.take("not"):
            return Node("not", (self.equal(),))
        node = self.joined()
        while sign := self.take("==", "!="):
            node = Node(sign, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise ValueError("a template lacks )")
        else:
            word = self.tokens.pop(0) if self.tokens else ""
            if word[:1] in ("'", '"') and word:
                node = Node("is", (word[1:-1],))
            elif word.isdigit():
                node = Node("is", (int(word),))
            elif word in NAMES:
                node = Node("name", (word,))
            else:
                raise ValueError(f"a template cannot use {word!r}")
        while self.take("|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if name not in FILTERS:
                raise ValueError(f"a template cannot use the filter {name!r}")
            node = Node("filter", (name, node))
        return node


OPERATIONS = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: str(a) + str(b),
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def fold(node: Node) -> Node:
    """Work out what does not depend on the conversation, and join neighbouring texts."""
    if node.kind in ("is", "name"):
        return node
    parts = tuple(fold(p) if isinstance(p, Node) else p for p in node.parts)
    if node.kind in OPERATIONS and all(p.kind == "is" for p in parts):
        return Node("is", (OPERATIONS[node.kind](*(p.parts[0] for p in parts)),))
    if node.kind == "filter" and parts[1].kind == "is":
        return Node("is", (FILTERS[parts[0]](str(parts[1].parts[0])),))
    if node.kind == "if" and parts[0].kind == "is":
        return parts[1] if parts[0].parts[0] else parts[2]
    if node.kind != "all":
        return Node(node.kind, parts)
    flat: list[Node] = []
    for part in parts:
        for p in part.parts if part.kind == "all" else (part,):
            fixed = p.kind == "write" and p.parts[0].kind == "is"
            if fixed and flat and flat[-1].kind == "write" and flat[-1].parts[0].kind == "is":
                p = Node("write", (Node("is", (str(flat.pop().parts[0].parts[0]) + str(p.parts[0].parts[0]),)),))
            flat.append(p)
    return Node("all", tuple(flat))


def _value(node: Node) -> Callable[[dict], Any]:
    if node.kind in ("is", "name"):
        it = node.parts[0]
        return (lambda at: it) if node.kind == "is" else lambda at: at[it]
    if node.kind == "filter":
        change, inner = FILTERS[node.parts[0]], _value(node.parts[1])
        return lambda at: change(str(inner(at)))
    parts = [_value(p) for p in node.parts]
    if node.kind in ("and", "or"):
        a, b = parts
        return (lambda at: a(at) and b(at)) if node.kind == "and" else lambda at: a(at) or b(at)
    work = OPERATIONS[node.kind]
    return lambda at: work(*(p(at) for p in parts))


Pieces = Iterator[tuple[str | None, bool]]


def _writer(node: Node, learned: bool = False) -> Callable[[dict], Pieces]:
    """A closure that gives (text, whether to learn it), and (None, False) after each turn."""
    if node.kind == "write":
        value = _value(node.parts[0])

        def write(at: dict) -> Pieces:
            yield str(value(at)), learned
        return write
    if node.kind == "if":
        test, then, other = _value(node.parts[0]), _writer(node.parts[1], learned), _writer(node.parts[2], learned)
        return lambda at: then(at) if test(at) else other(at)
    if node.kind == "generation":
        return _writer(node.parts[0], True)
    if node.kind == "for":
        body = _writer(node.parts[0], learned)

        def each(at: dict) -> Pieces:
            turns, index = at["turns"], 0
            turn = next(turns, None)
            while turn is not None:
                after, index = next(turns, None), index + 1
                yield from body({**at, "turn.role": turn[0], "turn.text": turn[1], "loop.first": index == 1,
                                 "loop.last": after is None, "loop.index": index})
                yield None, False
                turn = after
        return each
    parts = [_writer(p, learned) for p in node.parts]

    def every(at: dict) -> Pieces:
        for part in parts:
            yield from part(at)
    return every


def compiled(template: str) -> Callable[[Iterator[tuple[str, str]]], Pieces]:
    """A function from turns (role, text), read once, to the pieces of the formatted text."""
    outside = dict.fromkeys(NAMES, "")
    write = _writer(fold(Syntax(template).block()))
    return lambda turns: write({**outside, "turns": iter(turns)})


def formatted(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """(conv_id, part, text, learned) from rows (conv_id, turn, role, text).

    ``learned`` has the code points of the generation spans within ``text``.  All but
    very long conversations have one part, 0.
    """
    compiled(template)  # a faulty template fails here
    bound_batches(turns.sparkSession)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compiled(template)
        rows = (row for b in batches for row in zip(*(b.column(k).to_pylist() for k in range(3)), strict=True))
        done: list[tuple] = []
        size = 0
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            for part, (text, learned) in enumerate(_parts(write((role or "", text or "") for _, role, text in own))):
                done.append((conv_id, part, text, learned))
                size += len(text)
                if size > PART:
                    yield _table(done)
                    done, size = [], 0
        if done:
            yield _table(done)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(render, FORMATTED))


def _parts(pieces: Pieces) -> Iterator[tuple[str, list[dict]]]:
    texts, learned, size, given = [], [], 0, False
    for text, learn in pieces:
        if text is None:
            if size >= PART:
                yield "".join(texts), learned
                texts, learned, size, given = [], [], 0, True
        elif text:
            if learn:
                learned.append({"start": size, "end": size + len(text)})
            texts.append(text)
            size += len(text)
    if texts or not given:
        yield "".join(texts), learned


def _table(rows: list[tuple]) -> pa.RecordBatch:
    ids, parts, texts, learned = zip(*rows, strict=True)
    return pa.record_batch([
        pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(texts, pa.string()),
        pa.array(learned, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
        ["conv_id", "part", "text", "learned"])


TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def digests(texts: DataFrame) -> DataFrame:
    """Read conversations back from the output of ``formatted`` with the template TURNS.

    Per conversation: turns and a digest of them, and length and digest of all that is
    to be learned.  To be used right after ``formatted``, while parts are in order.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out = []
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            turns, learn = hashlib.sha256(), hashlib.sha256()
            n = chars = size = 0
            for _, _, text, learned in parts:
                size += len(text)
                for role, said in TURN.findall(text):
                    turns.update(f"{unline(role)}\n{unescape(said)}\n".encode())
                    n += 1
                for span in learned:
                    said = unescape(text[span["start"]:span["end"]])
                    learn.update(said.encode())
                    chars += len(said)
            out.append((conv_id, n, turns.hexdigest(), chars, learn.hexdigest(), size))
            if len(out) == 1000:
                yield _digest_rows(out)
                out = []
        if out:
            yield _digest_rows(out)

    return texts.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                  "loss_sha256 string, formatted_chars bigint")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
