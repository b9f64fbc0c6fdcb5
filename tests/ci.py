"""Text equality ignoring case, accents and trailing spaces (leading spaces count)."""

import unicodedata


def fold(s):
    s = s.rstrip(" ")
    s = unicodedata.normalize("NFKD", s.replace("đ", "d").replace("Đ", "D"))
    return "".join(c for c in s if not unicodedata.combining(c)).casefold()


def ci_equal(a, b):
    return a is not None and b is not None and fold(a) == fold(b)
