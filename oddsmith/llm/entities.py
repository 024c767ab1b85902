"""Detecting personal data with regular expressions, in built-in functions only.

A *match* is a stretch of text that one pattern finds. It consists of *parts*: entities, which have
a kind, and the wording around them that stays, such as a title, a country code or ``token = "``.
Quantifiers are bounded or possessive, so matching takes linear time and little stack on any text,
and a credential is found whole whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.checksums import iban_remainder, luhn_remainder
from oddsmith.llm.frames import bind_once, row_key
from oddsmith.llm.names import (
    CASE_ENDINGS,
    GIVEN_NAMES,
    NAME_STOPWORDS,
    STEM_SUFFIXES,
    TITLES,
)

NAME, SECRET = "name", "secret"

_MIN_IBAN_LENGTH = 15


class EntityRule(NamedTuple):
    """One way in which a kind of entity is found.

    ``head`` and ``tail`` match the ends of a match that stay. ``separators`` are characters that
    only format a value, so mentions that differ in them are the same entity; so are those that
    differ in case, except for credentials. Where values have check digits, ``valid_length`` tells
    how much of a match passes them, and the rest stays.
    """

    name: str
    pattern: str
    head: str = ""
    tail: str = ""
    separators: str = ""
    valid_length: Callable[[Column], Column] | None = None


def _valid_card_length(match: Column) -> Column:
    return F.when(luhn_remainder(match) == 0, F.length(match))


def _valid_iban_length(match: Column) -> Column:
    """What looks like the last groups may be a word or a number after the account."""

    def is_account(length: Column) -> Column:
        ends_a_group = F.substring(match, length + 1, 1).isin("", " ")
        return ends_a_group & (iban_remainder(F.substring(match, 1, length)) == 1)

    return F.array_max(
        F.filter(F.sequence(F.lit(_MIN_IBAN_LENGTH), F.length(match)), is_account)
    )


_ALPHANUMERIC = r"\p{L}\p{N}"
_IPV4_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = "(?::[0-9A-Fa-f]{1,4})"
_NOT_IN_NUMBER = r"(?<!\d[.,])"
_ENDS_NUMBER = r"(?!\.\d)"

_SECRET_LABEL = (
    "(?i:token|secret|pass(?:word|wd|phrase)|pwd|(?:api|access|secret|private)[_-]?key)"
    r"""["']?[ \t]*+[=:][ \t]*+"""
)
_NOT_QUOTED_PROSE = r"""(?!(?i:token|secret): ["'][\p{L},]++ )"""
_QUOTED_SECRET = "|".join(
    rf"{quote}(?:[^{quote}\\\n]++|\\.)++{quote}" for quote in "\"'"
)
_UNQUOTED_SECRET_LABEL = rf"""{_SECRET_LABEL}["']?|Bearer ++"""
_SECRET_PUNCTUATION = r"!#$%&*+./?@\\^_|~-"
_NOT_NEXT_QUERY_PARAM = r"(?!&\w++=)"

# Eight characters or more with a digit, up to the end of a sentence or the next parameter of a URL.
_UNQUOTED_SECRET = (
    rf"(?=(?:{_NOT_NEXT_QUERY_PARAM}[\p{{L}}{_SECRET_PUNCTUATION}])*+\p{{N}})"
    rf"(?:{_NOT_NEXT_QUERY_PARAM}(?![.:?](?![{_ALPHANUMERIC}.]))[{_ALPHANUMERIC}=:{_SECRET_PUNCTUATION}]){{8,}}+"
)
_API_KEY_PREFIX = (
    "AKIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|sk_test_|xox[abp]-"
)
_PRIVATE_KEY_HEADER = "BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"

# Where two kinds match at the same place, the earlier one wins.
ENTITY_RULES = (
    EntityRule(
        "email",
        rf"[{_ALPHANUMERIC}._%+-]{{1,254}}+@(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}",
        tail=r"\.\p{L}+",
    ),
    EntityRule(
        SECRET,
        f"{_NOT_QUOTED_PROSE}{_SECRET_LABEL}(?:{_QUOTED_SECRET})",
        head=_UNQUOTED_SECRET_LABEL,
        tail="[\"']",
    ),
    EntityRule(
        SECRET,
        f"(?:{_UNQUOTED_SECRET_LABEL}){_UNQUOTED_SECRET}",
        head=_UNQUOTED_SECRET_LABEL,
    ),
    EntityRule(
        SECRET,
        f"(?:{_API_KEY_PREFIX})[{_ALPHANUMERIC}_-]{{16,}}+",
        head=_API_KEY_PREFIX,
    ),
    EntityRule(
        SECRET,
        rf"(?<![_-])eyJ[{_ALPHANUMERIC}_-]{{8,}}+(?:=*+\.++[{_ALPHANUMERIC}_-]++)++",
        head="eyJ",
    ),
    EntityRule(
        SECRET,
        rf"{_PRIVATE_KEY_HEADER}(?:(?:[^-]++|-(?!-))++-----END|(?:\s++[{_ALPHANUMERIC}+/=]{{16,}}+)++)",
        head=_PRIVATE_KEY_HEADER,
        tail="-----END",
    ),
    EntityRule(
        "ipv4",
        rf"(?=\d){_NOT_IN_NUMBER}(?:{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}{_ENDS_NUMBER}",
    ),
    EntityRule(
        "ipv6",
        rf"[0-9A-Fa-f]{{4}}(?=:)(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})",
    ),
    EntityRule(
        "card",
        # Payment networks issue numbers that start with 22 to 27, or with 3 to 6.
        rf"(?=2[2-7]|[3-6]){_NOT_IN_NUMBER}"
        r"(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        separators=" -",
        valid_length=_valid_card_length,
    ),
    EntityRule("ssn", r"\d{3}-\d{2}-\d{4}", separators="-"),
    EntityRule(
        "phone",
        r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|(?<!\d\d )[2-9]\d\d [2-9]\d\d \d{4}(?! \d)"
        r"|\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){1,4}[ .-]?\d{1,4}"
        rf"{_ENDS_NUMBER})",
        head=r"\+\d{1,3}(?=\D)|\+\d{1,3}(?=\d{10}$)|\+\d",
        separators=" ().-",
    ),
    EntityRule(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        separators=" ",
        valid_length=_valid_iban_length,
    ),
)


def _case_variants_pattern(words: list[str]) -> str:
    return "|".join(
        sorted({spelling for word in words for spelling in (word, word.upper())})
    )


_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_ABBREVIATED_TITLES = [
    title for title in _ALL_TITLES if len(title) <= 3 or title == "Prof"
]
_TITLE = rf"(?:{'|'.join(_ABBREVIATED_TITLES)})\.|{'|'.join(_ALL_TITLES)}"
_KNOWN_GIVEN_NAME = _case_variants_pattern(
    [name for names in GIVEN_NAMES.values() for name in names]
)
_NAME_WORD = (
    rf"(?!(?:{_case_variants_pattern(NAME_STOPWORDS)})(?!\p{{L}}))(?=\p{{L}}[\p{{L}}'’])"
    r"\p{Lu}\p{L}{0,40}+(?:['’-]\p{Lu}\p{L}{1,40}+)?"
)
_PERSON_NAME = (
    rf"(?=\p{{Lu}})(?:(?:{_TITLE}|{_KNOWN_GIVEN_NAME})(?: \p{{Lu}}\.){{0,2}}(?: {_NAME_WORD}){{1,3}}"
    rf"|(?:{_TITLE}) ?\p{{IsHan}}{{2,3}})"
)

# Of a Russian family name only the stem is the entity, so all its forms get the same surrogate.
_CASE_ENDING = f"(?iu:{'|'.join(CASE_ENDINGS)})?"
_SURNAME_STEM = (
    rf"(?<!\p{{L}})(?!(?:{_KNOWN_GIVEN_NAME}|{'|'.join(_ALL_TITLES)})(?!\p{{L}}))"
    rf"\p{{L}}{{2,40}}?(?iu:{'|'.join(STEM_SUFFIXES)})(?={_CASE_ENDING}(?!\p{{L}}))"
)

_LETTER_SEQUENCE = r"\p{IsHan}+|[\p{L}&&\P{IsHan}]+"

# No match starts or ends inside a word, but Chinese is written without spaces.
_STARTS = f"(?<![{_ALPHANUMERIC}])"
_ENDS = rf"(?:(?![{_ALPHANUMERIC}])|(?<![{_ALPHANUMERIC}])|(?<=\p{{IsHan}}))"

# Most words are in lower case and lead on to another. None of those starts a match of any kind.
_NOT_PROSE = r"(?!\p{Ll}++[,.]?\s\p{L})"
_PII_PATTERN = f"{_STARTS}{_NOT_PROSE}(?:{'|'.join(kind.pattern for kind in ENTITY_RULES)}|{_PERSON_NAME}){_ENDS}"


def build_match_pattern(names: Column) -> Column:
    """The pattern for all matches in a text, where some ``names`` also count on their own."""
    opening = F.lit(rf"{_PII_PATTERN}|(?:{_STARTS}(?=\p{{Lu}})|(?=\p{{IsHan}}))(?iu:")
    with_names = F.concat(opening, F.array_join(names, "|"), F.lit(f"){_ENDS}"))
    return F.when(F.size(names) > 0, with_names).otherwise(_PII_PATTERN)


def find_pii_matches(docs: DataFrame) -> DataFrame:
    """One row per distinct document with personal data: its ``key``, ``names`` and ``matches``.

    A name that was found with a title or a known given name is then looked for throughout its
    document, so that "Okafor" is caught after "Mrs. Okafor". ``names`` holds their patterns.
    """
    found = docs.where(F.col("text").rlike(_PII_PATTERN)).select(
        row_key().alias("key"),
        "text",
        F.regexp_extract_all("text", F.lit(_PII_PATTERN), 0).alias("found"),
    )
    people = F.filter("found", lambda match: match.rlike(f"^{_PERSON_NAME}$"))
    words = F.regexp_extract_all(F.array_join(people, " "), F.lit(_LETTER_SEQUENCE), 0)
    words = F.filter(
        F.array_except(words, F.lit(_ALL_TITLES)), lambda word: F.length(word) > 1
    )
    names = F.transform(
        words,
        lambda word: F.regexp_replace(
            word, f"({_SURNAME_STEM}).*", f"$1{_CASE_ENDING}"
        ),
    )
    again = F.regexp_extract_all("text", build_match_pattern(F.col("names")), 0)
    matches = F.when(F.size("names") > 0, again).otherwise(F.col("found"))
    named = found.withColumn("names", names)
    return named.select("key", "names", matches.alias("matches")).distinct()


def explode_match_parts(matches: DataFrame) -> DataFrame:
    """One row per part of a match: ``key``, ``match_no``, ``part_no``, ``kind`` and ``value``.

    ``kind`` is null for wording that stays. ``entity`` is the value without its formatting. A name
    also says whether it stands where a given name does, and what gender its title implies.
    """
    each = matches.select("key", F.posexplode("matches").alias("match_no", "match"))
    parts = reduce(
        lambda otherwise, kind: F.when(
            F.col("match").rlike(rf"^(?:{kind.pattern})\z"), _split_entity_match(kind)
        ).otherwise(otherwise),
        reversed(ENTITY_RULES),
        _split_name_match(),
    )
    exploded = each.select(
        "key", "match_no", F.posexplode(parts).alias("part_no", "part")
    )
    flat = exploded.select("key", "match_no", "part_no", "part.*")
    plain = F.call_function(
        "translate", "value", get_separators(F.col("kind")), F.lit("")
    )
    entity = F.when(F.col("kind") == SECRET, F.col("value")).otherwise(F.lower(plain))
    return flat.withColumn("entity", entity)


def get_separators(kind: Column) -> Column:
    """The characters that only format the values of a kind."""
    own = [
        F.when(kind == each.name, each.separators)
        for each in ENTITY_RULES
        if each.separators
    ]
    return F.coalesce(*own, F.lit(""))


def _part_struct(
    value: Column, kind: Column, is_given: Column | None = None, gender=None
) -> Column:
    return F.struct(
        kind.cast("string").alias("kind"),
        value.alias("value"),
        (F.lit(False) if is_given is None else is_given).alias("is_given"),
        F.lit(gender).cast("string").alias("gender"),
    )


def _split_entity_match(kind: EntityRule) -> Column:
    match, stays = F.col("match"), F.lit(None)

    def parts(head: Column, value: Column, tail: Column) -> Column:
        own_kind = F.when(value.rlike(f"[{_ALPHANUMERIC}]"), kind.name)
        return F.array(
            _part_struct(head, stays),
            _part_struct(value, own_kind),
            _part_struct(tail, stays),
        )

    if kind.valid_length:
        return bind_once(
            F.coalesce(kind.valid_length(match), F.lit(0)),
            lambda length: parts(
                F.lit(""), F.left(match, length), F.substr(match, length + 1)
            ),
        )
    pattern = rf"(?s)^((?:{kind.head})?)(.*?)((?:{kind.tail})?)\z"
    return parts(*(F.regexp_extract(match, pattern, group) for group in (1, 2, 3)))


def _split_name_match() -> Column:
    gender = F.coalesce(
        *[
            F.when(
                F.col("match").rlike(rf"^(?:{'|'.join(titles)})[. ]"), F.lit(implied)
            )
            for implied, titles in TITLES.items()
            if implied
        ]
    )

    def parts(pieces: Column) -> Column:
        def part(piece: Column, place: Column) -> Column:
            earlier = F.coalesce(F.get(pieces, place - 1), F.lit(""))
            is_ending = earlier.rlike(r"^\p{IsCyrillic}") & piece.rlike(
                r"^\p{IsCyrillic}"
            )
            is_name = piece.rlike(r"^\p{L}{2}") & ~piece.isin(_ALL_TITLES) & ~is_ending
            # The pieces of a double family name are joined by a hyphen or an apostrophe.
            later = F.array_join(F.slice(pieces, place + 2, F.size(pieces)), "")
            return _part_struct(
                piece, F.when(is_name, NAME), later.contains(" "), gender
            )

        return F.transform(pieces, part)

    return bind_once(
        F.regexp_extract_all(
            "match", F.lit(rf"{_SURNAME_STEM}|{_LETTER_SEQUENCE}|\P{{L}}+"), 0
        ),
        parts,
    )
