"""Chat formatting: a template is compiled once and renders conversations with markers for generated text.

The template language has text, ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}``
and ``{% generation %}``, each block closed by ``{% end... %}``. Expressions are sandboxed: names, keys (``message.role``),
constants, ``+``, comparisons, ``and``/``or``/``not`` and filters (``x | escape``, applied after any ``+``); nothing else can
be called or reached.
A template becomes a syntax tree, constant parts are folded, and the tree becomes Python closures that give their output
piece by piece, so a conversation of any length is rendered while its turns stream through a task.

``escape`` makes control strings harmless: a backslash is put behind their first character, and backslashes are doubled.
``unescape`` undoes it exactly.

Turns are ordered by turn, then role, then text; null sorts first and is empty text. Rows without a conversation id form
one conversation. Repeated rows are repeated turns.
"""

from __future__ import annotations

import ast
import hashlib
import itertools
import operator
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | escape }}" + TEXT
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    + "{% else %}{{ message.text | escape }}{% endif %}" + END + "{% endfor %}")
PART_CHARS = 1 << 20

_CONTROL = re.compile(r"\\|<\||</?s>|\[/?INST\]")
_ESCAPED = re.compile(r"\\(\\?)")
_MARK = re.compile("|".join(map(re.escape, (TURN, TEXT, END))))


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


FILTERS: dict[str, Callable] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
_OPERATORS = {ast.Add: operator.add, ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt,
              ast.LtE: operator.le, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}

Scope = dict
Expression = Callable[[Scope], object]
Pieces = Iterator[tuple[str, bool]]


class TemplateError(ValueError):
    """The template uses something that its language lacks, or a block isn't closed."""


class _Constant:
    def __init__(self, value: object):
        self.value = value

    def __call__(self, scope: Scope) -> object:
        return self.value


def _fold(function: Callable, *parts: Expression) -> Expression:
    """``function`` applied to the values of ``parts``: right away if all are constant, else when rendering."""
    if all(isinstance(p, _Constant) for p in parts):
        return _Constant(function(*(p.value for p in parts)))
    return lambda scope: function(*(p(scope) for p in parts))


def _expression(node: ast.AST) -> Expression:
    match node:
        case ast.Expression():
            return _expression(node.body)
        case ast.Constant(value=str() | int() | float() | None):
            return _Constant(node.value)
        case ast.Name():
            return lambda scope, name=node.id: scope[name]
        case ast.Attribute():
            return _fold(lambda value, key=node.attr: value[key], _expression(node.value))
        case ast.BinOp(op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _fold(FILTERS[name], _expression(node.left))
        case ast.BinOp(op=ast.Add()):
            return _fold(operator.add, _expression(node.left), _expression(node.right))
        case ast.Compare(ops=[op]) if type(op) in _OPERATORS:
            return _fold(_OPERATORS[type(op)], _expression(node.left), _expression(node.comparators[0]))
        case ast.UnaryOp(op=ast.Not()):
            return _fold(operator.not_, _expression(node.operand))
        case ast.BoolOp():
            parts, stop = [_expression(v) for v in node.values], isinstance(node.op, ast.Or)
            if all(isinstance(p, _Constant) for p in parts):
                return _Constant((any if stop else all)(p.value for p in parts))
            return lambda scope: (any if stop else all)(p(scope) for p in parts)
    raise TemplateError(f"not allowed in an expression: {ast.dump(node)[:80]}")


def _parse(source: str) -> list[tuple]:
    """The syntax tree: ("text", str), ("value", expression), ("for", name, expression, body), ("generation", body) and
    ("if", [(condition, body), ...])."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)
    root: list[tuple] = []
    body, open_blocks = root, []
    compiled = lambda text: _expression(ast.parse(text.strip(), mode="eval"))
    for part in filter(None, parts):
        if part.startswith("{{"):
            body.append(("value", compiled(part[2:-2])))
            continue
        if not part.startswith("{%"):
            body.append(("text", part))
            continue
        word, _, rest = part[2:-2].strip().partition(" ")
        if word in ("for", "if", "generation"):
            inner: list[tuple] = []
            if word == "for":
                name, found, items = rest.partition(" in ")
                if not found or not name.strip().isidentifier():
                    raise TemplateError(f"not a loop: {part}")
                node = ("for", name.strip(), compiled(items), inner)
            else:
                node = ("if", [(compiled(rest), inner)]) if word == "if" else ("generation", inner)
            body.append(node)
            open_blocks.append((word, node, body))
            body = inner
        elif word in ("elif", "else") and open_blocks and open_blocks[-1][0] == "if":
            body = []
            open_blocks[-1][1][1].append((compiled(rest) if word == "elif" else _Constant(True), body))
        elif open_blocks and word == "end" + open_blocks[-1][0]:
            body = open_blocks.pop()[2]
        else:
            raise TemplateError(f"unexpected {part}")
    if open_blocks:
        raise TemplateError(f"{open_blocks[-1][0]} isn't closed")
    return root


def _folded(body: list[tuple]) -> list[tuple]:
    """Constant values become text, neighbouring text is joined, and branches that constants decide are settled."""
    out: list[tuple] = []
    for node in body:
        if node[0] == "value" and isinstance(node[1], _Constant):
            node = ("text", str(node[1].value))
        if node[0] == "if":
            branches = [b for b in node[1] if not (isinstance(b[0], _Constant) and not b[0].value)]
            if not branches:
                continue
            if isinstance(branches[0][0], _Constant):
                out += _folded(branches[0][1])
                continue
            node = ("if", [(c, _folded(b)) for c, b in branches])
        elif node[0] in ("for", "generation"):
            node = (*node[:-1], _folded(node[-1]))
        out.append(node)
    joined: list[tuple] = []
    for node in out:
        if node[0] == "text" and joined and joined[-1][0] == "text":
            node = ("text", joined.pop()[1] + node[1])
        joined.append(node)
    return joined


def _closure(body: list[tuple], generated: bool = False) -> Callable[[Scope], Pieces]:
    steps = []
    for node in body:
        match node:
            case ("text", text):
                steps.append(lambda scope, text=text: ((text, generated),))
            case ("value", value):
                steps.append(lambda scope, value=value: ((str(value(scope)), generated),))
            case ("generation", inner):
                steps.append(_closure(inner, True))
            case ("if", branches):
                ways = [(c, _closure(b, generated)) for c, b in branches]
                steps.append(lambda scope, ways=ways: next((way(scope) for c, way in ways if c(scope)), ()))
            case ("for", name, items, inner):
                inside = _closure(inner, generated)
                steps.append(lambda scope, name=name, items=items, inside=inside: itertools.chain.from_iterable(
                    inside({**scope, name: item}) for item in items(scope)))
    return lambda scope: itertools.chain.from_iterable(step(scope) for step in steps)


def compile_template(source: str) -> Callable[[Scope], Pieces]:
    """A function of the names a template may use; it gives the output piece by piece, each with whether it is generated."""
    return _closure(_folded(_parse(source)))


def _rendered(output: Pieces) -> Iterator[tuple[str, list[dict]]]:
    """Output in parts of about ``PART_CHARS``, with the generated spans of each; a piece is never split."""
    pieces, spans, size = [], [], 0
    for text, generated in output:
        if size + len(text) > PART_CHARS and pieces:
            yield "".join(pieces), spans
            pieces, spans, size = [], [], 0
        if generated:
            spans.append({"start": size, "end": size + len(text)})
        pieces.append(text)
        size += len(text)
    yield "".join(pieces), spans


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Conversations as training text: ``conv_id``, ``part``, ``text`` and ``generated``, the spans (code points of this
    part, end exclusive) that the model should learn to produce.

    A conversation is one part unless it is very long. Its parts follow one another within a partition.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compile_template(template)
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        parts = ((conv_id, k, *part) for conv_id, turns in itertools.groupby(rows, key=lambda r: r[0])
                 for k, part in enumerate(_rendered(compiled({"messages": ({"role": r or "", "text": t or ""} for _, r, t in turns)}))))
        for some in itertools.batched(parts, 500):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), (
                pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))],
                ["conv_id", "part", "text", "generated"])

    turns = conversations.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(render, "conv_id long, part long, text string, generated array<struct<start:long,end:long>>"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What stands in conversations formatted with ``TEMPLATE``, read from their text alone.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline of each turn), ``loss_chars`` and
    ``loss_sha256`` (all generated text, unescaped), ``formatted_chars``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "text", "generated"))))
        digests = (_digest(conv_id, parts) for conv_id, parts in itertools.groupby(rows, key=lambda r: r[0]))
        for some in itertools.batched(digests, 5000):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), (
                pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "text", "generated").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(conv_id: int | None, parts: Iterable[tuple]) -> tuple:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = chars = 0
    for _, text, generated in parts:
        chars += len(text)
        at = 0
        for mark in _MARK.finditer(text):
            turns.update(unescape(text[at:mark.start()]).encode())
            turns.update(b"" if mark[0] == TURN else b"\n")
            n_turns += mark[0] == END
            at = mark.end()
        turns.update(unescape(text[at:]).encode())
        for span in generated:
            said = unescape(text[span["start"]:span["end"]])
            loss.update(said.encode())
            loss_chars += len(said)
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
