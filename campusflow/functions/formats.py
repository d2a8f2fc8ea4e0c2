"""Format rules for emails, phone numbers and client addresses.

The patterns are written so that Java regular expressions (Spark) and RE2
(used by the SQL cross-checks) read them the same way: Unicode classes are
spelled out with ``\\p{..}`` and the end anchor is ``\\z``, with an optional
final newline where the rule allows one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: any Unicode letter or number, or underscore.
WORD = r"[\p{L}\p{N}_]"

# Email rule: word characters, dots and dashes around one '@', then a dot and
# a word-character suffix; one trailing newline is tolerated.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\." + WORD + r"+\n?\z"

# Phone rule: optional '+', optional '1', then 9 to 15 decimal digits.
PHONE_PATTERN = r"^\+?1?\p{Nd}{9,15}\n?\z"

# One IPv4 part, 0-255 without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_BODY = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"


def _ipv6_body() -> str:
    """IPv6 text forms: eight hex groups, or fewer around one '::' that stands
    for at least one group, optionally ending in an IPv4 tail worth two groups."""
    h16 = "[0-9A-Fa-f]{1,4}"
    ls32 = f"(?:{h16}:{h16}|{IPV4_BODY})"
    forms = [f"(?:{h16}:){{6}}{ls32}", f"::(?:{h16}:){{5}}{ls32}"]
    # Groups after '::' (as h16 ':' repeats) and the tail that follows them.
    tails = [(4, ls32), (3, ls32), (2, ls32), (1, ls32), (0, ls32), (0, h16), (0, "")]
    for max_before, (after, tail) in enumerate(tails):
        before = f"(?:(?:{h16}:){{0,{max_before}}}{h16})?" if max_before else f"(?:{h16})?"
        forms.append(f"{before}::(?:{h16}:){{{after}}}{tail}" if after else f"{before}::{tail}")
    return "(?:" + "|".join(forms) + ")"


IPV6_BODY = _ipv6_body()
IPV4_PATTERN = rf"^{IPV4_BODY}\z"
IPV6_PATTERN = rf"^{IPV6_BODY}\z"


def valid_email(col: Column) -> Column:
    """True when the whole value follows the email rule; null stays null."""
    return col.rlike(EMAIL_PATTERN)


def valid_phone(col: Column) -> Column:
    return col.rlike(PHONE_PATTERN)


def ip_version(col: Column) -> Column:
    """4 or 6 for a valid address, else null (empty, padded, malformed or null)."""
    return (F.when(col.rlike(IPV4_PATTERN), F.lit(4))
            .when(col.rlike(IPV6_PATTERN), F.lit(6))
            .cast("int"))


def valid_ip(col: Column) -> Column:
    return F.coalesce(ip_version(col).isNotNull(), F.lit(False))
