"""SPDX licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0``."""

import re
from typing import NamedTuple

# Restriction score by licence identifier prefix, from 0 (unrestricted) to 1 (no reuse).
RESTRICTION_SCORES = {
    "0bsd": 0.0,
    "agpl": 0.8,
    "apache": 0.2,
    "bsd": 0.1,
    "cc-by": 0.2,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "cc-by-sa": 0.5,
    "cc0": 0.0,
    "epl": 0.4,
    "gfdl": 0.6,
    "gpl": 0.7,
    "isc": 0.1,
    "lgpl": 0.5,
    "mit": 0.1,
    "mpl": 0.4,
    "public-domain": 0.0,
    "reserved": 1.0,
    "unlicense": 0.0,
    "zlib": 0.1,
}
UNKNOWN_RESTRICTION = 0.9
# A WITH exception only grants extra permissions, so it scales its licence's restriction score down by this factor.
EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# An expression ends at a line break, a comment terminator or sentence-ending punctuation.
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")


class LicenseTerms(NamedTuple):
    """The licences named in an expression and the restriction score of its most permissive option."""

    labels: list[str]
    restriction: float


def get_restriction_score(identifier: str) -> float:
    """Return the score of the identifier's longest known hyphen-delimited prefix, or ``UNKNOWN_RESTRICTION``."""
    normalized = identifier.removesuffix("+") + "-"
    matches = [
        prefix for prefix in RESTRICTION_SCORES if normalized.startswith(prefix + "-")
    ]
    return RESTRICTION_SCORES[max(matches, key=len)] if matches else UNKNOWN_RESTRICTION


def parse_expression(text: bytes, offset: int = 0) -> tuple[LicenseTerms | None, int]:
    """Evaluate the expression at ``offset`` and return its terms (None if malformed) and its end offset."""
    tokens = []
    while token := _TOKEN.match(text, offset):
        tokens.append(token[1].decode().lower())
        offset = token.end()
    postfix = _to_postfix(tokens)
    return (_evaluate_postfix(postfix) if postfix else None), offset


def _to_postfix(tokens: list[str]) -> list[str] | None:
    """Run the shunting-yard algorithm. Return None unless operands and operators alternate and parentheses balance."""
    output, operators, expects_operand = [], [], True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            return None
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operators
                and operators[-1] != "("
                and _PRECEDENCE[operators[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif operators:
                operators.pop()
            else:
                return None
    return None if expects_operand or "(" in operators else output + operators[::-1]


def _evaluate_postfix(postfix: list[str]) -> LicenseTerms:
    """Evaluate a postfix expression. The stack holds each operand's restriction score and start index in ``labels``."""
    labels, stack = [], []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((get_restriction_score(token), len(labels)))
            labels.append(token)
            continue
        (right, right_start), (left, left_start) = stack.pop(), stack.pop()
        if token == "with":
            del labels[right_start:]
            stack.append((left * EXCEPTION_FACTOR, left_start))
        else:
            combine = min if token == "or" else max
            stack.append((combine(left, right), left_start))
    restriction, _ = stack.pop()
    return LicenseTerms(sorted(set(labels)), restriction)
