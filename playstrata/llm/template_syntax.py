"""AST and parser for the chat template language.

The language is a small subset of the Jinja-style syntax commonly used in chat templates::

    {{ value }}  {# comment #}  {% set name = value %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} text the model is trained to generate {% endgeneration %}

Expressions support quoted strings, integers, ``true``, ``false``, ``none``, names, ``message.role``
or ``message['role']``, ``value | filter(arguments)``, the operators in ``PRECEDENCE``, ``not``, and
``a if test else b``. A ``-`` just inside a tag delimiter strips the whitespace on that side.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

STRING_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
TAG_START_PATTERN = re.compile(r"\{([{%#])(-?)")
COMMENT_END_PATTERN = re.compile(r".*?(?P<end>-?#\})", re.DOTALL)
TOKEN_PATTERN = re.compile(
    rf"\s*(?:(?P<end>-?[%}}]\}})|(?P<word>{STRING_PATTERN}|\w+|[=!<>]=|[-+%~<>=|.,()\[\]]))",
    re.DOTALL,
)

TAG_ENDS = {"{": "}}", "%": "%}", "#": "#}"}
KEYWORDS = {"true": True, "false": False, "none": None}
STRING_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}

NOT_PRECEDENCE = 3
PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(["==", "!=", "<", "<=", ">", ">=", "in"], 4),
    **dict.fromkeys(["+", "-"], 5),
    "~": 6,
    "%": 7,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass(frozen=True)
class Constant:
    value: str | int | None


@dataclass(frozen=True)
class Name:
    """A variable or field reference, such as ``message.role``."""

    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter call."""

    function: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class ShortCircuit:
    """``first or second`` if ``stop_on`` is true, else ``first and second``."""

    stop_on: bool
    first: "Expression"
    second: "Expression"


Expression = Constant | Name | Apply | Conditional | ShortCircuit


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class Loop:
    variable: str
    body: "Body"


@dataclass(frozen=True)
class Generation:
    body: "Body"


Statement = Output | Assign | If | Loop | Generation
Body = tuple[Statement, ...]


def parse(source: str) -> Body:
    """Parse template source into an AST."""
    return _parse_body(_scan_fragments(source), until=())[0]


class _Tag:
    """Recursive descent parser for the tokens inside a single tag."""

    def __init__(self, tokens: list[str]):
        self._words = tokens[::-1]

    def peek(self) -> str:
        return self._words[-1] if self._words else ""

    def accept(self, token: str) -> bool:
        return self.peek() == token and bool(self._words.pop())

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self.accept(token):
                raise TemplateError(f"expected {token!r} but found {self.peek()!r}")

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise TemplateError(f"expected a name but found {self.peek()!r}")
        return self._words.pop()

    def finish(self) -> None:
        if self._words:
            raise TemplateError(f"unexpected {self.peek()!r}")

    def final_expression(self) -> Expression:
        expr = self._expression()
        self.finish()
        return expr

    def _expression(self) -> Expression:
        expr = self._operation(0)
        if not self.accept("if"):
            return expr
        test = self._operation(0)
        return Conditional(
            test, expr, self._expression() if self.accept("else") else Constant("")
        )

    def _operation(self, parent_precedence: int) -> Expression:
        if self.accept("not"):
            left = Apply("not", (self._operation(NOT_PRECEDENCE),))
        else:
            left = self._filtered()
        while PRECEDENCE.get(op := self.peek(), 0) > parent_precedence:
            self.expect(op)
            right = self._operation(PRECEDENCE[op])
            if op in ("and", "or"):
                left = ShortCircuit(op == "or", left, right)
            else:
                left = Apply(op, (left, right))
        return left

    def _filtered(self) -> Expression:
        expr = self._atom()
        while self.accept("|"):
            filter_name, operands = self.name(), [expr]
            if self.accept("("):
                while len(operands) == 1 or self.accept(","):
                    operands.append(self._expression())
                self.expect(")")
            expr = Apply(filter_name, tuple(operands))
        return expr

    def _atom(self) -> Expression:
        if self.accept("("):
            expr = self._expression()
            self.expect(")")
            return expr
        if self.peek().isdecimal():
            return Constant(int(self._words.pop()))
        if not self.peek().isidentifier():
            return Constant(self._string())
        name = self.name()
        if name in KEYWORDS:
            return Constant(KEYWORDS[name])
        if self.accept("."):
            name += f".{self.name()}"
        elif self.accept("["):
            name += f".{self._string()}"
            self.expect("]")
        return Name(name)

    def _string(self) -> str:
        if not self.peek().startswith(("'", '"')):
            raise TemplateError(f"expected a value but found {self.peek()!r}")
        content = self._words.pop()[1:-1]
        return re.sub(
            r"(?s)\\(.)", lambda match: STRING_ESCAPES.get(match[1], match[1]), content
        )


Fragments = Iterator[Output | _Tag]


def _scan_fragments(source: str) -> Fragments:
    """Yield an ``Output`` for literal text and ``{{ }}``, and an unparsed ``_Tag`` for ``{% %}``."""
    pos, trim_start = 0, False
    while True:
        tag_start = TAG_START_PATTERN.search(source, pos)
        text = source[pos : tag_start.start() if tag_start else None]
        text = text.lstrip() if trim_start else text
        yield Output(Constant(text.rstrip() if tag_start and tag_start[2] else text))
        if not tag_start:
            return
        kind = tag_start[1]
        pos = tag_start.end()
        tokens = []
        pattern = COMMENT_END_PATTERN if kind == "#" else TOKEN_PATTERN
        while (match := pattern.match(source, pos)) and not match["end"]:
            tokens.append(match["word"])
            pos = match.end()
        if not match or not match["end"].endswith(TAG_ENDS[kind]):
            raise TemplateError(f"malformed tag at character {tag_start.start()}")
        pos = match.end()
        trim_start = match["end"].startswith("-")
        if kind != "#":
            yield (
                _Tag(tokens) if kind == "%" else Output(_Tag(tokens).final_expression())
            )


def _parse_body(
    fragments: Fragments, until: tuple[str, ...]
) -> tuple[Body, _Tag | None]:
    """Parse up to a tag whose keyword is in ``until``, and return the statements and that tag."""
    statements = []
    for fragment in fragments:
        if isinstance(fragment, _Tag) and fragment.peek() in until:
            return tuple(statements), fragment
        statements.append(
            fragment
            if isinstance(fragment, Output)
            else _statement(fragment, fragments)
        )
    if until:
        raise TemplateError(f"missing {until[-1]}")
    return tuple(statements), None


def _parse_block(opening_tag: _Tag, fragments: Fragments, end_keyword: str) -> Body:
    opening_tag.finish()
    body, closing_tag = _parse_body(fragments, until=(end_keyword,))
    closing_tag.expect(end_keyword)
    closing_tag.finish()
    return body


def _statement(tag: _Tag, fragments: Fragments) -> Statement:
    match tag.name():
        case "if":
            return _parse_if(tag, fragments)
        case "generation":
            return Generation(_parse_block(tag, fragments, "endgeneration"))
        case "for":
            variable = tag.name()
            tag.expect("in", "messages")
            return Loop(variable, _parse_block(tag, fragments, "endfor"))
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assign(name, tag.final_expression())
        case unknown:
            raise TemplateError(f"unexpected {unknown!r}")


def _parse_if(tag: _Tag, fragments: Fragments) -> If:
    test = tag.final_expression()
    then, closing_tag = _parse_body(fragments, until=("elif", "else", "endif"))
    match closing_tag.name():
        case "elif":
            return If(test, then, (_parse_if(closing_tag, fragments),))
        case "else":
            return If(test, then, _parse_block(closing_tag, fragments, "endif"))
    closing_tag.finish()
    return If(test, then, ())
