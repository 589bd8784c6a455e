"""Chat template compiler: folds constants and compiles the remaining AST to closures.

Templates are sandboxed by restricting the language. They can only use strings, numbers and
booleans, call the functions listed in this module, and loop once over the messages. There is no
Python evaluation or attribute lookup, and undefined names fail at compile time.
"""

import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from playstrata.llm.template_syntax import (
    Apply,
    Assign,
    Body,
    Conditional,
    Constant,
    Expression,
    Generation,
    If,
    Loop,
    Name,
    Output,
    ShortCircuit,
    Statement,
    TemplateError,
    parse,
)

Value = str | int | None
Scope = dict[str, Value]

LOOP_FIELDS = "loop.index0", "loop.index", "loop.first", "loop.last", "loop.length"

# Guards against exponential string growth from repeated concatenation.
MAX_STRING_LENGTH = 1 << 27


class UntrustedText(str):
    """Text from a conversation, escaped when it is concatenated or written to the output."""


class ControlStringEscaper:
    """Reversibly escapes control strings by inserting a backslash after their first character.

    Existing backslashes are doubled. A control string prefix at the end of the text is also
    escaped, since subsequent text could complete it.
    """

    def __init__(self, control_strings: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise TemplateError(
                "a control string needs two characters or more, and no backslash"
            )
        patterns = [r"\\"]
        for control in control_strings:
            partial_patterns = (
                re.escape(control[1:end]) + r"\Z" for end in range(1, len(control))
            )
            lookahead = "|".join([re.escape(control[1:]), *partial_patterns])
            patterns.append(f"{re.escape(control[0])}(?={lookahead})")
        self._risk = re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        return str(self._risk.sub(r"\g<0>\\", text))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


@dataclass
class RenderBuffer:
    """Accumulates rendered text and ``(start, end)`` code point offsets of generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


RenderStep = Callable[[Scope, RenderBuffer], None]


class ChatTemplate:
    """A compiled chat template.

    ``control_strings`` are escaped in roles and message content to prevent injection. ``constants``
    are compile-time values, such as special tokens or whether to append a generation prompt.
    ``tree`` is the AST after constant folding.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        constants: Mapping[str, Value] | None = None,
    ):
        self.escaping = ControlStringEscaper(control_strings)
        compiler = _Compiler(self.escaping, constants or {})
        try:
            self.tree = compiler.fold_body(parse(source))
        except RecursionError:
            raise TemplateError("the template is nested too deeply") from None
        loop_index = next(
            (i for i, node in enumerate(self.tree) if isinstance(node, Loop)), None
        )
        if loop_index is None:
            raise TemplateError(
                "a template needs a loop over the messages at its top level"
            )
        loop, names = self.tree[loop_index], set()
        self._turn_names = (
            f"{loop.variable}.role",
            f"{loop.variable}.content",
            *LOOP_FIELDS,
        )
        self._opening = compiler.body(self.tree[:loop_index], names)
        self._turn = compiler.body(loop.body, {*names, *self._turn_names})
        self._closing = compiler.body(self.tree[loop_index + 1 :], names)

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        first_index: int = 0,
        total: int | None = None,
    ) -> RenderBuffer:
        """Render ``(role, content)`` pairs starting at ``first_index`` of ``total`` messages.

        Variables assigned in the loop are scoped to one iteration, so a conversation can be
        rendered in independent chunks and concatenated in order.
        """
        total = len(messages) if total is None else total
        scope, out = {}, RenderBuffer()
        self._opening(scope, RenderBuffer() if first_index else out)
        for index, message in enumerate(messages, first_index):
            loop_values = index, index + 1, index == 0, index + 1 == total, total
            values = (*map(UntrustedText, message), *loop_values)
            self._turn(scope | dict(zip(self._turn_names, values, strict=True)), out)
        if first_index + len(messages) == total:
            self._closing(scope, out)
        return out


class _Compiler:
    def __init__(self, escaper: ControlStringEscaper, constants: Mapping[str, Value]):
        self._escaping = escaper
        self._constants = constants
        self._functions = {
            "==": operator.eq,
            "!=": operator.ne,
            "<": operator.lt,
            "<=": operator.le,
            ">": operator.gt,
            ">=": operator.ge,
            "in": lambda item, container: item in container,
            "not": operator.not_,
            "+": lambda a, b: self._concatenate(a, b) if isinstance(a, str) else a + b,
            "-": operator.sub,
            "%": lambda a, b: operator.index(a) % b,
            "~": self._concatenate,
            "length": len,
            "trim": _preserve_taint(str.strip),
            "lower": _preserve_taint(str.lower),
            "upper": _preserve_taint(str.upper),
            "capitalize": _preserve_taint(str.capitalize),
        }

    def fold_body(self, body: Body) -> Body:
        """Fold constant expressions, eliminate dead branches and merge adjacent literals."""
        folded = []
        for statement in (stmt for node in body for stmt in self._fold_statement(node)):
            match folded[-1:], statement:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(previous_text))], Output(Constant(text)):
                    folded[-1] = Output(Constant(previous_text + text))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(self, node: Statement) -> Iterable[Statement]:
        match node:
            case Output(value):
                value = self._fold(value)
                is_constant = isinstance(value, Constant)
                return [
                    Output(
                        Constant(self._as_text(value.value)) if is_constant else value
                    )
                ]
            case Assign(name, _) if name in self._constants:
                raise TemplateError(f"{name} is a constant")
            case Assign(name, value):
                return [Assign(name, self._fold(value))]
            case If(test, then, otherwise):
                if isinstance(test := self._fold(test), Constant):
                    return self.fold_body(then if test.value else otherwise)
                return [If(test, self.fold_body(then), self.fold_body(otherwise))]
            case Loop(variable, body):
                return [Loop(variable, self.fold_body(body))]
            case Generation(body):
                return [Generation(self.fold_body(body))]

    def _fold(self, node: Expression) -> Expression:
        match node:
            case Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case Apply(function, operands):
                node = Apply(function, tuple(map(self._fold, operands)))
                if all(isinstance(operand, Constant) for operand in node.operands):
                    return Constant(self._expression(node, set())({}))
            case Conditional(test, then, otherwise):
                if isinstance(test := self._fold(test), Constant):
                    return self._fold(then if test.value else otherwise)
                return Conditional(test, self._fold(then), self._fold(otherwise))
            case ShortCircuit(stop_on, left, right):
                if isinstance(left := self._fold(left), Constant):
                    return left if bool(left.value) == stop_on else self._fold(right)
                return ShortCircuit(stop_on, left, self._fold(right))
        return node

    def body(self, body: Body, names: set[str], generating: bool = False) -> RenderStep:
        """Compile statements to a closure, adding assigned variables to the in-scope ``names``."""
        steps = [self._statement(node, names, generating) for node in body]

        def render_body(scope: Scope, out: RenderBuffer) -> None:
            for step in steps:
                step(scope, out)

        return render_body

    def _statement(
        self, node: Statement, names: set[str], generating: bool
    ) -> RenderStep:
        match node:
            case Output(Constant(text)):
                return lambda scope, out: out.write(text)
            case Output(value):
                evaluate = self._expression(value, names)
                return lambda scope, out: out.write(self._as_text(evaluate(scope)))
            case Assign(name, value):
                evaluate = self._expression(value, names)
                names.add(name)
                return lambda scope, out: scope.update({name: evaluate(scope)})
            case If(test, then, otherwise):
                test_fn = self._expression(test, names)
                then_fn, else_fn = (
                    self.body(branch, names, generating) for branch in (then, otherwise)
                )
                return lambda scope, out: (then_fn if test_fn(scope) else else_fn)(
                    scope, out
                )
            case Generation(body) if not generating:
                return _track_generation_span(self.body(body, names, generating=True))
        raise TemplateError(
            "a template has only one loop, and generation blocks do not nest"
        )

    def _expression(
        self, node: Expression, names: set[str]
    ) -> Callable[[Scope], Value]:
        match node:
            case Constant(value):
                return lambda scope: value
            case Name(name) if name in names:
                return lambda scope: scope.get(name)
            case Apply(name, operands) if name in self._functions:
                operands = [self._expression(operand, names) for operand in operands]
                return _compile_call(name, self._functions[name], operands)
            case Conditional(test, then, otherwise):
                test_fn, then_fn, else_fn = (
                    self._expression(expr, names) for expr in (test, then, otherwise)
                )
                return lambda scope: (then_fn if test_fn(scope) else else_fn)(scope)
            case ShortCircuit(stop_on, left, right):
                left = self._expression(left, names)
                right = self._expression(right, names)
                return lambda scope: (
                    v if bool(v := left(scope)) == stop_on else right(scope)
                )
            case Name(name) | Apply(name, _):
                raise TemplateError(f"{name} is not defined")

    def _as_text(self, value: Value) -> str:
        if isinstance(value, UntrustedText):
            return self._escaping.escape(value)
        return "" if value is None else str(value)

    def _concatenate(self, left: Value, right: Value) -> str:
        left = self._as_text(left)
        right = self._as_text(right)
        if len(left) + len(right) > MAX_STRING_LENGTH:
            raise TemplateError(
                f"the template builds a string of over {MAX_STRING_LENGTH} characters"
            )
        return left + right


def _preserve_taint(transform: Callable[..., str]) -> Callable[..., str]:
    return lambda text, *args: type(text)(transform(text, *args))


def _compile_call(
    name: str, function: Callable, operands: Sequence[Callable]
) -> Callable:
    def apply(scope: Scope) -> Value:
        values = [operand(scope) for operand in operands]
        try:
            return function(*values)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot apply {name}: {error}") from error

    return apply


def _track_generation_span(step: RenderStep) -> RenderStep:
    def render_with_span(scope: Scope, out: RenderBuffer) -> None:
        start = out.length
        step(scope, out)
        out.spans.append((start, out.length))

    return render_with_span
