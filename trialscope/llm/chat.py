"""Chat formatting with compiled templates.

A template is text with tags, in a small sandboxed language:

=============================================  ============================================
``{{ turn.text | escape }}``                   the value of an expression
``{% for turn in turns %} … {% endfor %}``     once for each item
``{% if a == 'b' %} … {% else %} … {% endif %}``  a choice; ``elif`` too
``{% generation %} … {% endgeneration %}``     text that the model is trained to write
=============================================  ============================================

Expressions know names, fields, strings, ``+ == != and or not``, parentheses and the
filters ``escape`` and ``trim``. There are no calls and no access to Python objects. A
template is parsed into a syntax tree, constants are folded, and the tree becomes nested
Python closures, which write a conversation piece by piece and note where its generated
parts lie.

Null roles and texts count as empty. Turns are ordered by number, null first, then by role
and text; repeated rows are repeated turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that steer a model. None may appear in a text as it stands.
CONTROLS = ("[INST]", "[/INST]", "<s>", "</s>")
#: A role between the INST marks, then what was said; the assistant's words are to be learned.
CHAT_TEMPLATE = (
    "{% for turn in turns %}[INST]{{ turn.role | escape }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}")

_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROLS))
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.S)
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[+().|]))")


def escape(text: str) -> str:
    """Puts a backslash into each control string; those that have some get one more."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip}


class TemplateError(ValueError):
    """A template that the language does not allow."""


# A syntax tree is made of tuples: the kind of the node, then its parts.

class _Expression:
    """Parses one expression."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(m[0].strip())
            at = m.end()

    def next(self, *wanted: str) -> str | None:
        if self.tokens and (not wanted or self.tokens[0] in wanted):
            return self.tokens.pop(0)
        return None

    def parse(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.next("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.next("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.next("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.joined()
        if sign := self.next("==", "!="):
            tree = (sign, tree, self.joined())
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.next("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.value()
        while self.next("|"):
            if (name := self.next()) not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = ("filter", name, tree)
        return tree

    def value(self) -> tuple:
        token = self.next()
        if token == "(":
            tree = self.either()
            if not self.next(")"):
                raise TemplateError("missing )")
            return tree
        if token and token[0] in "'\"":
            return ("constant", token[1:-1])
        if not token or not (token[0].isalpha() or token[0] == "_"):
            raise TemplateError(f"expected a value, found {token!r}")
        tree = ("name", token)
        while self.next("."):
            tree = ("field", tree, self.next() or "")
        return tree


def parse(template: str) -> tuple:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for m in _TAG.finditer(template):
        pieces += [("text", template[at:m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", template[at:]))
    pieces.reverse()

    def block(*ends: str) -> tuple[tuple, str]:
        nodes = []
        while pieces:
            kind, body = pieces.pop()
            if kind == "text":
                nodes.append(("write", ("constant", body)))
            elif kind == "value":
                nodes.append(("write", _Expression(body).parse()))
            elif body.split(" ")[0] in ends:
                return ("block", *nodes), body
            elif m := re.fullmatch(r"for (\w+) in (.+)", body):
                nodes.append(("for", m[1], _Expression(m[2]).parse(), block("endfor")[0]))
            elif body.startswith("if "):
                nodes.append(choice(body[3:]))
            elif body == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {body!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return ("block", *nodes), ""

    def choice(condition: str) -> tuple:
        then, end = block("elif", "else", "endif")
        other: tuple = ("block",)
        if end.startswith("elif "):
            other = ("block", choice(end[5:]))
        elif end == "else":
            other = block("endif")[0]
        return ("if", _Expression(condition).parse(), then, other)

    return block()[0]


def fold(node: tuple) -> tuple:
    """The same tree with constant parts worked out and neighbouring texts joined."""
    kind, *parts = node
    parts = [fold(p) if isinstance(p, tuple) else p for p in parts]
    if kind in OPERATIONS and all(p[0] == "constant" for p in parts):
        return ("constant", OPERATIONS[kind](*[p[1] for p in parts]))
    if kind == "filter" and parts[1][0] == "constant":
        return ("constant", FILTERS[parts[0]](_text(parts[1][1])))
    if kind == "if" and parts[0][0] == "constant":
        return parts[1] if parts[0][1] else parts[2]
    if kind == "block":
        nodes: list[tuple] = []
        for p in parts:
            for n in p[1:] if p[0] == "block" else [p]:
                if n == ("write", ("constant", "")):
                    continue
                if nodes and all(x[0] == "write" and x[1][0] == "constant" for x in (n, nodes[-1])):
                    nodes[-1] = ("write", ("constant", _text(nodes[-1][1][1]) + _text(n[1][1])))
                else:
                    nodes.append(n)
        return ("block", *nodes)
    return (kind, *parts)


def _text(value: object) -> str:
    return "" if value is None else str(value)


OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: _text(a) + _text(b), "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a}


def _evaluator(node: tuple) -> Callable[[dict], object]:
    kind, *parts = node
    if kind == "constant":
        return lambda names, value=parts[0]: value
    if kind == "name":
        return lambda names, name=parts[0]: names.get(name)
    if kind == "field":
        of, name = _evaluator(parts[0]), parts[1]
        return lambda names: found.get(name) if isinstance(found := of(names), dict) else None
    if kind == "filter":
        change, of = FILTERS[parts[0]], _evaluator(parts[1])
        return lambda names: change(_text(of(names)))
    operation, operands = OPERATIONS[kind], [_evaluator(p) for p in parts]
    return lambda names: operation(*[o(names) for o in operands])


class _Output:
    """Text written so far, and the generated spans in code points."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []


def _writer(node: tuple) -> Callable[[dict, _Output], None]:
    kind, *parts = node
    if kind == "write":
        value = _evaluator(parts[0])

        def write(names: dict, out: _Output) -> None:
            text = _text(value(names))
            out.pieces.append(text)
            out.length += len(text)
        return write
    if kind == "block":
        writers = [_writer(p) for p in parts]

        def write_all(names: dict, out: _Output) -> None:
            for w in writers:
                w(names, out)
        return write_all
    if kind == "for":
        name, items, body = parts[0], _evaluator(parts[1]), _writer(parts[2])

        def repeat(names: dict, out: _Output) -> None:
            found = items(names)
            for item in found if isinstance(found, list) else []:
                body({**names, name: item}, out)
        return repeat
    if kind == "if":
        condition, then, other = _evaluator(parts[0]), _writer(parts[1]), _writer(parts[2])
        return lambda names, out: then(names, out) if condition(names) else other(names, out)
    inside = _writer(parts[0])

    def generation(names: dict, out: _Output) -> None:
        start = out.length
        inside(names, out)
        out.spans.append((start, out.length))
    return generation


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that gives the text and its generated spans."""
    write = _writer(fold(parse(template)))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(names, out)
        return "".join(out.pieces), out.spans
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a conversation that ``CHAT_TEMPLATE`` formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, formatted, spans) for each conversation; spans are [start, end) in code points.

    A conversation becomes one value, so it has to fit in a task's memory.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        for rows in batches:
            made = [render(turns=[dict(role=t["role"], text=t["text"]) for t in turns]) for turns in rows["turns"]]
            yield pd.DataFrame({"id": rows["id"], "formatted": [m[0] for m in made],
                                "spans": [[{"start": a, "end": b} for a, b in m[1]] for m in made]})

    kind = dict(turns.dtypes)[id_col]
    return whole.mapInPandas(write, f"id {kind}, formatted string, spans array<struct<start: long, end: long>>") \
        .withColumnRenamed("id", id_col)
