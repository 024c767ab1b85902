"""The check digits of card and account numbers, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_char_array(text: Column) -> Column:
    """A text as an array of its code points."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def luhn_remainder(number: Column) -> Column:
    """The Luhn sum of a text's digits modulo 10, which is 0 for a valid card number."""

    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (1 + place % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), 0)), weighted
    )
    return F.aggregate(terms, F.lit(0), lambda so_far, term: so_far + term) % 10


def iban_remainder(account: Column) -> Column:
    """The remainder modulo 97 of ISO 7064, which is 1 for a valid account number."""

    def fold(remainder: Column, sign: Column) -> Column:
        number = F.conv(sign, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Za-z]"), 0), F.lit(0), fold
    )
