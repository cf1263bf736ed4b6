"""SPDX license expressions, such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Zlib``."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

# SPDX operators, from lowest to highest precedence.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
ATOM_PRECEDENCE = len(PRECEDENCE) + 1

TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-]+[a-z0-9]+)*\+?)")

# A license exception only adds permissions, so it scales the restriction score down by this factor.
EXCEPTION_RESTRICTION_FACTOR = 0.75


class ExpressionError(ValueError):
    """Raised when a license expression is malformed."""


class LicenseTerms(NamedTuple):
    """An evaluated expression: text with minimal parentheses, restriction score and licenses."""

    text: str
    restriction: float
    licenses: tuple[str, ...]
    binding: int = ATOM_PRECEDENCE


def parse(text: str, start: int = 0) -> list[str]:
    """Parse the lowercase expression at ``start`` to postfix using the shunting-yard algorithm.

    Parsing stops at the end of the line, or earlier at trailing prose or a comment terminator.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, depth = True, 0
    while match := TOKEN_PATTERN.match(text, start):
        token, start = match[1], match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ExpressionError(
            "a licence is missing" if expects_operand else "a bracket stays open"
        )
    return output + operator_stack[::-1]


def evaluate(
    postfix: list[str], get_restriction: Callable[[str], float]
) -> LicenseTerms:
    """Evaluate a postfix expression: OR takes the lower restriction score, AND the higher."""
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(_combine(left, token, right))
        else:
            stack.append(LicenseTerms(token, get_restriction(token), (token,)))
    return stack.pop()


def _combine(left: LicenseTerms, operator: str, right: LicenseTerms) -> LicenseTerms:
    precedence = PRECEDENCE[operator]
    operands = [
        operand.text if operand.binding >= precedence else f"({operand.text})"
        for operand in (left, right)
    ]
    text = f" {operator.upper()} ".join(operands)
    if operator != "with":
        restriction = (min if operator == "or" else max)(
            left.restriction, right.restriction
        )
        return LicenseTerms(
            text, restriction, left.licenses + right.licenses, precedence
        )
    if left.binding != ATOM_PRECEDENCE or right.binding != ATOM_PRECEDENCE:
        raise ExpressionError("WITH joins one licence and one exception")
    return LicenseTerms(
        text, left.restriction * EXCEPTION_RESTRICTION_FACTOR, left.licenses, precedence
    )
