"""Attack-signature predicates built from literal substring tests.

Matching is literal and, unless asked otherwise, case-sensitive; no URL
decoding or trimming.  A NULL column matches nothing but does not hide a match
in the other column (SQL three-valued OR).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The attack strings of the detection rule, in the rule's order.
ATTACK_STRINGS = ("sqlmap", "nikto", "OR 1=1", "UNION SELECT", "<script>", "' OR '1'='1")

# The rule looks for every string in the user agent but skips 'sqlmap' in the
# request path, so the default rule keeps that asymmetry.
USER_AGENT_STRINGS = ATTACK_STRINGS
REQUEST_PATH_STRINGS = ATTACK_STRINGS[1:]

SIGNATURE_SCORE = 95
SIGNATURE_ATTACK_TYPE = "attack-signature"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(column: Column) -> Column:
    """Map A-Z to a-z and leave every other character as it is."""
    return F.translate(column, _UPPER, _LOWER)


def ascii_lower_text(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


def contains_any(column: Column, patterns, ignore_case: bool = False) -> Column:
    """True when ``column`` contains one of ``patterns``; NULL for a NULL column."""
    if ignore_case:
        column = ascii_lower(column)
        patterns = [ascii_lower_text(p) for p in patterns]
    return reduce(or_, [column.contains(p) for p in patterns])


def signature_predicate(user_agent_patterns=USER_AGENT_STRINGS,
                        request_path_patterns=REQUEST_PATH_STRINGS,
                        ignore_case: bool = False,
                        user_agent: str = "user_agent",
                        request_path: str = "request_path") -> Column:
    """Row-level signature test over the user agent and the request path."""
    terms = []
    if user_agent_patterns:
        terms.append(contains_any(F.col(user_agent), user_agent_patterns, ignore_case))
    if request_path_patterns:
        terms.append(contains_any(F.col(request_path), request_path_patterns, ignore_case))
    return reduce(or_, terms)


def signature_flag(**kwargs) -> Column:
    """The predicate as a non-NULL boolean, for use as a column value."""
    return F.coalesce(signature_predicate(**kwargs), F.lit(False))


def builtin_signature_flag() -> Column:
    """The detection rule's own predicate (``sqlmap`` only in the user agent)."""
    return signature_flag()


def all_columns_predicate(ignore_case: bool = False) -> Column:
    """Every attack string sought in both columns."""
    return signature_predicate(ATTACK_STRINGS, ATTACK_STRINGS, ignore_case)
