"""Display text: status badges, dates and money or percent strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Badge markers: green for good standing, yellow for waiting, red for bad,
# white for anything else.
GREEN, YELLOW, RED, WHITE = "🟢 ", "🟡 ", "🔴 ", "⚪ "


def student_badge(status: Column) -> Column:
    """Marker plus the status as stored; null shows as 'None'."""
    marker = (F.when(status == "active", GREEN).when(status == "inactive", RED)
              .when(status == "suspended", YELLOW).otherwise(WHITE))
    return F.concat(marker, F.coalesce(status, F.lit("None")))


def title_case(text: Column) -> Column:
    """Upper-case the first letter of each word, lower-case the rest.

    A word starts after any character that is not a letter, so
    'in_review' becomes 'In_Review' (``initcap`` splits on spaces only).
    """
    chars = F.split(F.lower(text), "")
    shaped = F.transform(
        chars,
        lambda c, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(c)
        ).otherwise(c),
    )
    return F.array_join(shaped, "")


def document_badge(status: Column) -> Column:
    marker = (F.when(status == "pending", YELLOW).when(status == "verified", GREEN)
              .when(status == "rejected", RED).otherwise(WHITE))
    return F.concat(marker, title_case(F.coalesce(status, F.lit("None"))))


def money_text(value: Column) -> Column:
    """'$' then the amount with thousands commas and two decimals."""
    return F.concat(F.lit("$"), F.format_number(value, 2))


def percent_text(value: Column) -> Column:
    return F.concat(F.format_number(value, 1), F.lit("%"))


def mean_half_even(total: Column, count: Column, places: int) -> Column:
    """Exact ``total / count`` rounded to ``places`` decimals, halves to even.

    Whole-number arithmetic only, so a mean that is exactly half-way rounds to
    the even digit instead of following the binary value of a double.
    """
    scale = 10 ** places
    num = total.cast("long") * F.lit(scale)
    den = count.cast("long")
    rem = F.pmod(num, den)
    quot = ((num - rem) / den).cast("long")
    twice = rem * 2
    rounded = (F.when(twice > den, quot + 1).when(twice < den, quot)
               .otherwise(quot + F.pmod(quot, F.lit(2))))
    return F.when(den > 0, rounded.cast("double") / F.lit(float(scale)))
