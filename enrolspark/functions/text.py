"""Text cleaning and checking as built-in column expressions (no Python UDFs).

Lengths and cuts count code points, as Spark's ``length`` and ``substring`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped by the form trimming: ASCII controls \t \n \v \f \r,
# every Unicode space separator (NBSP, ideographic space, ...) and the BOM.
WS_CLASS = r"[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]"

# Phone numbers accepted by the forms: 0 or +84, then 8 to 10 digits.
PHONE_PATTERN = r"^(0|\+84)[0-9]{8,10}\z"

# Staff usernames: ASCII letters, digits and underscore.
USERNAME_PATTERN = r"^[A-Za-z0-9_]+\z"

# One-time codes: exactly six ASCII digits.
CODE_PATTERN = r"^[0-9]{6}\z"

# An address: one '@' with non-empty parts, no white space, a dot in the domain.
EMAIL_PATTERN = (r"^[^@\t\n\x{0B}\f\r\p{Z}\x{FEFF}]+@[^@\t\n\x{0B}\f\r\p{Z}\x{FEFF}]*\."
                 r"[^@\t\n\x{0B}\f\r\p{Z}\x{FEFF}]*\z")

# HTML escaping of form text, applied in this order (ampersand first).
HTML_ESCAPES = [("&", "&amp;"), ('"', "&quot;"), ("'", "&#x27;"), ("<", "&lt;"),
                (">", "&gt;"), ("/", "&#x2F;"), ("\\", "&#x5C;"), ("`", "&#96;")]

# Mail providers whose local parts have aliases, as the address normaliser treats them.
GMAIL_DOMAINS = ("gmail.com", "googlemail.com")
PLUS_TAG_DOMAINS = ("outlook.com", "hotmail.com", "live.com", "icloud.com", "me.com")
DASH_TAG_DOMAINS = ("yahoo.com",)


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(c, rf"^{WS_CLASS}+|{WS_CLASS}+\z", "")


def html_escape(c: Column) -> Column:
    out = c
    for a, b in HTML_ESCAPES:
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def cp_len(c: Column) -> Column:
    """Length in code points."""
    return F.length(c)


def is_blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_email(c: Column) -> Column:
    """True when ``c`` is an address (see EMAIL_PATTERN); null input gives null."""
    return c.rlike(EMAIL_PATTERN)


def normalize_email(c: Column) -> Column:
    """Canonical form of a valid address; callers apply it only to valid ones.

    Lower-cases the whole address. Gmail drops dots and any '+tag' from the
    local part and maps googlemail.com to gmail.com; the other listed
    providers drop '+tag' (Yahoo drops '-tag').
    """
    low = F.lower(c)
    local = F.substring_index(low, "@", 1)
    domain = F.substring_index(low, "@", -1)
    plus_cut = F.substring_index(local, "+", 1)
    gmail_local = F.replace(plus_cut, F.lit("."), F.lit(""))
    dash_cut = F.substring_index(local, "-", 1)
    return (F.when(domain.isin(*GMAIL_DOMAINS), F.concat(gmail_local, F.lit("@gmail.com")))
            .when(domain.isin(*PLUS_TAG_DOMAINS), F.concat(plus_cut, F.lit("@"), domain))
            .when(domain.isin(*DASH_TAG_DOMAINS), F.concat(dash_cut, F.lit("@"), domain))
            .otherwise(low))


def ci_key(c: Column) -> Column:
    """Comparison key ignoring case, accents and trailing spaces (leading spaces count)."""
    return F.collate(c, "UNICODE_CI_AI_RTRIM")
