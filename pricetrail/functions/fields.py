"""Field rules of card extraction and reporting, as Spark column expressions.

All rules are built-in expressions (regexp, higher-order array functions,
``try_cast``), so they stay in whole-stage codegen and are safe under ANSI
mode: malformed values become NULL instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with the Unicode White_Space property
# ((?U) makes Java's \s follow that property, so tabs, CR/LF, U+00A0 and
# U+3000 are stripped, which plain trim() does not do).
OUTER_WS = r"(?U)^\s+|\s+$"
ASCII_DIGITS = r"^[0-9]+$"

# Cards are numbered inside a page; a page holds at most this many cards, so
# page_id * CARDS_PER_PAGE + card_pos is a total order in fetch order.
CARDS_PER_PAGE = 65536

INT_MAX = 2147483647


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, OUTER_WS, "")


def card_seq(page_id: Column, card_pos: Column) -> Column:
    """Observation sequence number of a card: page, then position.

    A page with more cards than a page has numbers for ends the job.
    """
    too_many = F.raise_error(F.lit(f"a page has more than {CARDS_PER_PAGE} cards")).cast("bigint")
    return page_id.cast("bigint") * F.lit(CARDS_PER_PAGE) + F.when(
        card_pos >= CARDS_PER_PAGE, too_many).otherwise(card_pos.cast("bigint"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def resolve_url(has_link: Column, href: Column, base: Column, rule: Column) -> Column:
    """Absolute listing URL from a card link under the site's URL rule.

    No link gives ''; a link without href gives NULL (a rejected card).
    'always_prefix' prefixes the base to whatever href holds;
    'prefix_unless_http' keeps hrefs starting with 'http', maps '' to '' and
    prefixes anything else.
    """
    prefixed = F.concat(base, href)
    by_rule = (F.when(rule == F.lit("always_prefix"), prefixed)
               .when(href.startswith("http"), href)
               .when(href == F.lit(""), F.lit(""))
               .otherwise(prefixed))
    return (F.when(~has_link, F.lit(""))
            .when(href.isNull(), F.lit(None).cast("string"))
            .otherwise(by_rule))


def parse_price(text: Column) -> Column:
    """Price from trimmed price text: keep ASCII digits and dots, then read.

    No digits or dots left gives 0.0; a malformed number (a lone dot, two or
    more dots) gives NULL, which rejects the card.
    """
    kept = F.regexp_replace(text, r"[^0-9.]", "")
    well_formed = kept.rlike(r"^[0-9]*\.?[0-9]*$") & kept.rlike(r"[0-9]")
    return (F.when(kept == F.lit(""), F.lit(0.0))
            .when(well_formed, kept.try_cast("double"))
            .otherwise(F.lit(None).cast("double")))


def positional_year(details: Column) -> Column:
    """Detail 0 read as a year when it is all ASCII digits, else 0.

    NULL when the digits overflow an int (a bad_number card).
    """
    d0 = F.get(details, 0)
    return (F.when(d0.rlike(ASCII_DIGITS), d0.try_cast("bigint"))
            .otherwise(F.lit(0))).try_cast("int")


def positional_mileage(details: Column) -> Column:
    """ASCII digits of detail 1 read as a number, 0 if none.

    NULL when the digits overflow a bigint (a bad_number card).
    """
    digits = F.regexp_replace(F.get(details, 1), r"[^0-9]", "")
    return (F.when(digits.isNull() | (digits == F.lit("")), F.lit(0).cast("bigint"))
            .otherwise(digits.try_cast("bigint")))


def positional_location(details: Column) -> Column:
    """Detail 2, or '' when there are fewer details."""
    return F.coalesce(F.get(details, 2), F.lit(""))


def scanned_year(details: Column, fetched_year: Column) -> Column:
    """First all-digit detail with a value from 1950 to the fetch year, else 0."""
    def plausible(x: Column) -> Column:
        value = x.try_cast("bigint")
        return x.rlike(ASCII_DIGITS) & value.between(F.lit(1950), fetched_year)
    first = F.get(F.filter(details, plausible), 0)
    return F.coalesce(first.try_cast("int"), F.lit(0))


def scanned_location(details: Column) -> Column:
    """The last detail, whatever it holds, or '' for no details."""
    return F.coalesce(F.try_element_at(details, F.lit(-1)), F.lit(""))


def make_of(title: Column) -> Column:
    """Text before the first U+0020 space (the whole title if none)."""
    return F.get(F.split(title, " ", 2), 0)


def model_of(title: Column) -> Column:
    """Text after the first U+0020 space, or ''."""
    return F.coalesce(F.get(F.split(title, " ", 2), 1), F.lit(""))


def percent_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100; NULL when previous is 0."""
    return F.try_divide(current - previous, previous) * F.lit(100)


def format_money(c: Column) -> Column:
    """Two decimals, no thousands separator, half away from zero."""
    return F.format_string("%.2f", c)


def format_percent(c: Column) -> Column:
    """Two decimals followed by '%'."""
    return F.format_string("%.2f%%", c)


def week_start(d: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding a date."""
    return F.date_sub(F.next_day(d, "Mon"), 7)
