"""Convert calculation formulas to postfix notation for evaluation in Spark.

A formula consists of numbers, property names, ``+ - * /``, comparisons, parentheses,
``min(...)``, ``max(...)``, ``abs(x)`` and ``if x then y else z``. The parser uses an explicit
operator stack instead of recursion, so formulas may be nested to any depth.
"""

import re
from collections import deque

# (operation, numeric literal to push or None, property name to push or None)
Step = tuple[str, float | None, str | None]

# Operator precedence. ``else`` is lowest, so its branch extends as far right as possible.
_BINARY_PRECEDENCE = {
    **dict.fromkeys(("<", "<=", ">", ">=", "=", "!="), 1),
    "+": 2,
    "-": 2,
    "*": 3,
    "/": 3,
}
_PRECEDENCE = {"else": 0, **_BINARY_PRECEDENCE, "negate": 4, "abs": 4}
_NUMBER = re.compile(r"[0-9]*\.[0-9]+|[0-9]+")
_NAME = re.compile(r"[A-Za-z0-9_]+")
_TOKEN = re.compile(rf"[0-9]*\.[0-9]+|{_NAME.pattern}|[<>!]=|\S")
_BOUNDARY_TOKEN = ""


def to_postfix(formula: str) -> list[Step] | None:
    """Return the formula's steps in postfix order, or ``None`` if it is malformed."""
    tokens = deque([*_TOKEN.findall(formula), _BOUNDARY_TOKEN])
    steps, operator_stack = [], [_BOUNDARY_TOKEN]
    try:
        while tokens:
            steps.append(_read_operand(tokens, operator_stack))
            while tokens and not _read_operator(
                tokens.popleft(), operator_stack, steps
            ):
                pass
    except ValueError:
        return None
    return steps


def _read_operand(tokens: deque[str], operator_stack: list[str]) -> Step:
    """Read the next number or name, pushing prefix operators and opening tokens onto the stack."""
    while True:
        token = tokens.popleft()
        if token in ("(", "if") or (token == "abs" and tokens[0] == "("):
            operator_stack.append(token)
        elif token == "-":
            operator_stack.append("negate")
        elif token in ("min", "max") and tokens[0] == "(":
            operator_stack.append(token + tokens.popleft())
        elif _NUMBER.fullmatch(token):
            return "number", float(token), None
        elif _NAME.fullmatch(token):
            return "property", None, token
        else:
            raise ValueError(f"Unexpected {token!r}")


def _read_operator(token: str, operator_stack: list[str], steps: list[Step]) -> bool:
    """Emit the operators completed by ``token`` and return whether an operand must follow."""
    while _PRECEDENCE.get(operator_stack[-1], -1) >= _BINARY_PRECEDENCE.get(token, 0):
        operator = operator_stack.pop()
        steps.append(("if" if operator == "else" else operator, None, None))
    if token in _BINARY_PRECEDENCE:
        operator_stack.append(token)
        return True

    match operator_stack.pop(), token:
        case ("(", ")") | ("", ""):
            return False
        case ("if", "then") | ("then", "else"):
            operator_stack.append(token)
            return True
        case ("min(" | "max(" | "min," | "max," as call, "," | ")"):
            if call.endswith(","):
                steps.append((call[:-1], None, None))
            if token == ",":
                operator_stack.append(f"{call[:-1]},")
            return token == ","
    raise ValueError(f"Unexpected {token!r}")
