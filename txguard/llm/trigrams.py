"""Which trigrams a text must hold for a regular expression to match.

A query is a disjunction of conjunctions: a set of sets of lower-case
trigrams. A text can match only if it holds all trigrams of one of the inner
sets. An empty inner set means that nothing is mandatory.
"""

from __future__ import annotations

import re
from itertools import product

_parser = re._parser
_MOST_STRINGS = 64  # alternatives followed before a part counts as unknown

Query = frozenset[frozenset[str]]


def _strings(items) -> list[str | None]:
    """Every alternative of a parsed pattern as literal text; a null character
    stands for a part that is not known."""
    found = [""]
    for op, arg in items:
        name = str(op)
        part = ["\0"]
        if name == "LITERAL":
            part = [chr(arg).lower()]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            part = sorted({chr(a).lower() for _, a in arg})
        elif name == "SUBPATTERN":
            part = _strings(arg[-1])
        elif name == "BRANCH":
            part = [s for branch in arg[1] for s in _strings(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, body = arg
            inner = _strings(body)
            if low == high == 1:
                part = inner
            elif (low, high) == (0, 1):
                part = ["", *inner]
            elif low:
                part = [s + "\0" for s in inner]
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            part = [""]
        if len(found) * len(part) > _MOST_STRINGS:
            part = ["\0"]
        found = [a + b for a, b in product(found, part)]
    return found


def trigram_query(pattern: str) -> Query:
    """The trigram query of ``pattern``, whose letters count in either case."""
    alternatives = {
        frozenset(s[i : i + 3] for s in text.split("\0") for i in range(len(s) - 2))
        for text in _strings(_parser.parse(pattern))
    }
    # An alternative that asks for more than another adds nothing.
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))
