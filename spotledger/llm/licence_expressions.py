"""SPDX licence expressions, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

# WITH has the highest precedence and OR the lowest.
PRECEDENCE = {"with": 3, "and": 2, "or": 1}
# An exception waives some licence obligations, so the restriction score is scaled by this factor.
EXCEPTION_SHARE = 0.75

_TOKEN = re.compile(r"[ \t]*+([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def to_postfix(text: str, start: int = 0) -> list[str] | None:
    """Convert the lowercase expression at ``start`` to postfix using the shunting-yard algorithm.

    Parsing stops at the first unexpected token. Returns None if the expression is incomplete there.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in _tokenize(text, start):
        if expects_operand and token == "(" and operator_stack[-1:] != ["with"]:
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token not in (*PRECEDENCE, "(", ")"):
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
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operator_stack[::-1]


def evaluate(
    postfix: list[str], get_restriction: Callable[[str], float]
) -> tuple[float, list[str]]:
    """Return a postfix expression's restriction score and the licences it references.

    OR takes the least restrictive score, and AND takes the most restrictive.
    """
    scores, licences = [], []
    for token in postfix:
        if token == "with":
            del scores[-1], licences[-1]
            scores[-1] *= EXCEPTION_SHARE
        elif token in PRECEDENCE:
            scores[-2:] = [(max if token == "and" else min)(scores[-2:])]
        else:
            scores.append(get_restriction(token))
            licences.append(token)
    return scores[0], licences


def _tokenize(text: str, pos: int) -> Iterator[str]:
    while token := _TOKEN.match(text, pos):
        yield token[1]
        pos = token.end()
