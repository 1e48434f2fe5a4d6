"""User names: anonymous address kinds and case/space folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One decimal number 0..255 of one to three digits (no sign, no spaces).
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Four such numbers joined by dots and nothing else.
IPV4_PATTERN = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

#: Only hexadecimal digits and colons, with at least one colon.
IPV6_PATTERN = r"\A[0-9A-Fa-f:]*:[0-9A-Fa-f:]*\z"

#: Characters removed from both ends when folding a name: space, tab, line breaks.
FOLD_TRIM = " \t\n\r"


def user_kind(user: Column | str = "user") -> Column:
    """``ipv4``, ``ipv6`` or ``registered``; anonymous editors are known by address.

    No trimming: a trailing space makes a name registered.
    """
    u = F.col(user) if isinstance(user, str) else user
    return (F.when(u.rlike(IPV4_PATTERN), F.lit("ipv4"))
            .when(u.rlike(IPV6_PATTERN), F.lit("ipv6"))
            .otherwise(F.lit("registered")))


def fold_name(user: Column | str = "user") -> Column:
    """Name with surrounding spaces, tabs and line breaks removed, in lower case letter by letter.

    ``lower`` maps capital sigma by its place in the word and dotted capital I to two
    characters; both are mapped to one fixed letter first.
    """
    u = F.col(user) if isinstance(user, str) else user
    return F.lower(F.translate(F.trim(u, F.lit(FOLD_TRIM)), "Σİ", "σi"))
