"""A small, sandboxed chat template language, compiled to closures.

A template has exactly one top-level `{% for message in messages %}...{% endfor %}` loop. The other tags can appear
anywhere: `{{ expression }}` writes a value; `{% if %}`, `{% elif %}`, `{% else %}` and `{% endif %}` form conditionals;
and `{% generation %}...{% endgeneration %}` marks the text the model is trained to generate.

Expressions use Python syntax but are never executed as Python. They may use literals, the template's constants, the
names in `LOOP_NAMES`, and the operators and functions listed below. Nothing else is accessible, and expressions cannot
loop or multiply, so untrusted templates are safe to run.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

LOOP_NAMES = (
    "message.role",
    "message.content",
    "loop.index",
    "loop.first",
    "loop.last",
)
FUNCTIONS = {
    "lower": str.lower,
    "upper": str.upper,
    "title": str.title,
    "trim": str.strip,
}
OPERATORS = {
    ast.Add: operator.add,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.Gt: operator.gt,
    ast.In: lambda item, items: item in items,
}

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses something the sandbox does not allow."""


class Node(NamedTuple):
    """A syntax tree node.

    `kind` is constant, name, call or choice for expressions, and text, write, sequence, choice, generation or loop for
    statements. `value` holds a literal value, a variable name, a call's function, or whether a write is escaped.
    """

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass
class RenderContext:
    """Rendering state: the output buffer, loop variables, and code point `spans` written by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0
    names: dict[str, Any] = field(default_factory=dict)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class Escaper:
    """Reversibly escapes text so that no control marker starts inside it, including a partial marker at its end.

    Backslashes and the first character of each marker are replaced by a backslash, the hex code point and a semicolon.
    """

    def __init__(self, markers: Sequence[str]):
        if any(
            not marker or marker[0] in "0123456789abcdef;" or "\\" in marker
            for marker in markers
        ):
            raise TemplateError(
                "a control string may not be empty, or overlap the escape sequences"
            )
        trailing_prefixes = [
            re.escape(marker[:end]) + r"\Z"
            for marker in markers
            for end in range(1, len(marker))
        ]
        first_chars = re.escape("".join({"\\", *(marker[0] for marker in markers)}))
        lookahead = "|".join([r"\\", *map(re.escape, markers), *trailing_prefixes])
        self._unsafe = re.compile(f"[{first_chars}](?<=(?={lookahead}).)", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda match: f"\\{ord(match[0]):x};", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\([0-9a-f]+);", lambda match: chr(int(match[1], 16)), text)


class ChatTemplate:
    """A compiled template. Control `markers` are escaped in every output value that depends on a message."""

    def __init__(
        self,
        source: str,
        markers: Sequence[str] = (),
        constants: Mapping[str, Any] | None = None,
    ):
        self.tree = fold(parse(source, constants or {}))
        statements = self.tree.children
        loop_indices = [i for i, node in enumerate(statements) if node.kind == "loop"]
        if len(loop_indices) != 1:
            raise TemplateError("a template needs exactly one loop over the messages")
        before, (loop, *after) = (
            statements[: loop_indices[0]],
            statements[loop_indices[0] :],
        )
        escape = Escaper(markers).escape
        sections = (
            Node("sequence", children=tuple(nodes))
            for nodes in (before, loop.children, after)
        )
        self._opening, self._turn, self._closing = (
            _compile_node(section, escape) for section in sections
        )

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        first_turn: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) pairs and return the text and its generation spans.

        `messages` may be a slice of a conversation of `total_turns` turns, starting at the zero-based `first_turn`.
        Concatenating the rendered slices gives the same text as rendering the whole conversation.
        """
        ctx = RenderContext()
        total_turns = len(messages) if total_turns is None else total_turns
        if first_turn == 0:
            self._opening(ctx)
        for index, (role, content) in enumerate(messages, first_turn + 1):
            ctx.names = dict(
                zip(
                    LOOP_NAMES, (role, content, index, index == 1, index == total_turns)
                )
            )
            self._turn(ctx)
        if first_turn + len(messages) == total_turns:
            self._closing(ctx)
        return "".join(ctx.pieces), ctx.spans


def parse(source: str, constants: Mapping[str, Any]) -> Node:
    """Parse a template into a syntax tree."""
    scope = {name: Node("constant", value) for name, value in constants.items()}
    return _block(iter(_TAG.split(source)), scope, closers=())[0]


def fold(node: Node) -> Node:
    """Apply constant folding to calls, conditionals and writes, and merge adjacent text nodes."""
    node = node._replace(children=tuple(map(fold, node.children)))
    match node:
        case Node("call", func, args) if all(arg.kind == "constant" for arg in args):
            try:
                return Node("constant", func(*(arg.value for arg in args)))
            except TypeError as error:
                raise TemplateError(str(error)) from error
        case Node("choice", _, (Node("constant", condition), then, otherwise)):
            return then if condition else otherwise
        case Node("write", False, (Node("constant", value),)):
            return Node("text", str(value))
        case Node("sequence", _, statements):
            merged = []
            for child in (
                n
                for stmt in statements
                for n in (stmt.children if stmt.kind == "sequence" else [stmt])
            ):
                if child.kind == "text" and merged and merged[-1].kind == "text":
                    merged[-1] = Node("text", merged[-1].value + child.value)
                elif child != Node("text", ""):
                    merged.append(child)
            return Node("sequence", children=tuple(merged))
    return node


def _block(
    tokens: Iterator[str], scope: Mapping[str, Node], closers: Sequence[str]
) -> tuple[Node, str, str]:
    """Parse statements up to one of `closers`. Return the block, the closing keyword and the rest of that tag."""
    statements = []
    for token in tokens:
        if not _TAG.fullmatch(token):
            if "{{" in token or "{%" in token:
                raise TemplateError(f"a tag is not closed in {token!r}")
            statements.append(Node("text", token))
        elif token.startswith("{{"):
            expr = _parse_expression(token[2:-2], scope)
            statements.append(Node("write", _references_message(expr), (expr,)))
        else:
            keyword, rest = re.fullmatch(
                r"\s*(\w*)(.*)", token[2:-2], re.DOTALL
            ).groups()
            if keyword in closers:
                return Node("sequence", children=tuple(statements)), keyword, rest
            if keyword == "for" and closers:
                raise TemplateError(
                    "the loop over the messages must be at the top level"
                )
            statements.append(_parse_statement(keyword, rest, tokens, scope))
    if closers:
        raise TemplateError(f"{closers[-1]} is missing")
    return Node("sequence", children=tuple(statements)), "", ""


def _parse_statement(
    keyword: str, rest: str, tokens: Iterator[str], scope: Mapping[str, Node]
) -> Node:
    match keyword, rest.split():
        case "for", ["message", "in", "messages"]:
            loop_scope = {**scope, **{name: Node("name", name) for name in LOOP_NAMES}}
            return Node("loop", children=(_block(tokens, loop_scope, ["endfor"])[0],))
        case "generation", []:
            return Node(
                "generation", children=(_block(tokens, scope, ["endgeneration"])[0],)
            )
        case "if", _:
            then, closer, next_condition = _block(
                tokens, scope, ["elif", "else", "endif"]
            )
            if closer == "elif":
                otherwise = _parse_statement("if", next_condition, tokens, scope)
            else:
                otherwise = (
                    _block(tokens, scope, ["endif"])[0]
                    if closer == "else"
                    else Node("sequence")
                )
            return Node(
                "choice", children=(_parse_expression(rest, scope), then, otherwise)
            )
    raise TemplateError(f"unexpected tag: {keyword}{rest}")


def _parse_expression(source: str, scope: Mapping[str, Node]) -> Node:
    def build_call(func: Callable, *args: ast.expr) -> Node:
        return Node("call", func, tuple(map(convert, args)))

    def convert(expr: ast.expr) -> Node:
        match expr:
            case ast.Constant(str() | int() as value):
                return Node("constant", value)
            case ast.Name() | ast.Attribute() if ast.unparse(expr) in scope:
                return scope[ast.unparse(expr)]
            case ast.Tuple(items) | ast.List(items):
                return build_call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), [arg], []) if name in FUNCTIONS:
                return build_call(FUNCTIONS[name], arg)
            case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
                return build_call(OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in OPERATORS
            ):
                return build_call(OPERATORS[type(op)], left, right)
            case ast.BoolOp(ast.And(), operands):
                return build_call(
                    lambda *values: next(
                        (value for value in values if not value), values[-1]
                    ),
                    *operands,
                )
            case ast.BoolOp(ast.Or(), operands):
                return build_call(
                    lambda *values: next(
                        (value for value in values if value), values[-1]
                    ),
                    *operands,
                )
            case ast.IfExp(condition, then, otherwise):
                return Node(
                    "choice",
                    children=(convert(condition), convert(then), convert(otherwise)),
                )
        raise TemplateError(f"not allowed here: {ast.unparse(expr)}")

    try:
        return convert(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source!r}") from error


def _references_message(node: Node) -> bool:
    return (node.kind == "name" and node.value.startswith("message.")) or any(
        map(_references_message, node.children)
    )


def _compile_node(
    node: Node, escape: Callable[[str], str]
) -> Callable[[RenderContext], Any]:
    """Compile a node into a closure that evaluates an expression or renders a statement to the context."""
    value = node.value
    child_funcs = [_compile_node(child, escape) for child in node.children]

    def render_sequence(ctx: RenderContext) -> None:
        for func in child_funcs:
            func(ctx)

    def render_generation(ctx: RenderContext) -> None:
        start = ctx.length
        num_prior_spans = len(ctx.spans)
        render_sequence(ctx)
        ctx.spans[num_prior_spans:] = [(start, ctx.length)]

    maybe_escape = escape if node.kind == "write" and value else str
    return {
        "constant": lambda ctx: value,
        "name": lambda ctx: ctx.names[value],
        "call": lambda ctx: value(*[func(ctx) for func in child_funcs]),
        "choice": lambda ctx: (
            child_funcs[1](ctx) if child_funcs[0](ctx) else child_funcs[2](ctx)
        ),
        "text": lambda ctx: ctx.write(value),
        "write": lambda ctx: ctx.write(maybe_escape(str(child_funcs[0](ctx)))),
        "sequence": render_sequence,
        "generation": render_generation,
    }[node.kind]
