"""Generate keyed, type-consistent surrogates for entities using only built-in Spark functions.

Candidates are seeded by an HMAC of the entity's kind, its value and an attempt number, so they
cannot be reversed or predicted without the secret. A candidate is rejected if it collides with a
real entity in the corpus or with another entity's surrogate, and unassigned entities retry in the
next round. Surrogates stay unique and preserve their format for any number of entities:

- A name is always one word of the same script and gender. Once the common names are exhausted,
  names are generated from syllables, adding one syllable per round.
- Any other value keeps its length and the class of each character. If real values occupy more than
  half of a format's value space, too few are available. The remaining entities then swap values
  using a keyed permutation with no fixed points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmith.execution import create_local_dataframe
from oddsmith.llm.checksums import to_char_array, iban_remainder, luhn_remainder
from oddsmith.llm.entities import NAME, SECRET, get_separators
from oddsmith.llm.frames import LookupTable, bind_once
from oddsmith.llm.names import (
    ALPHABETS,
    FAMILY_NAME_ENDINGS,
    FEMALE,
    FEMALE_ENDING_PATTERN,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    HAN_FAMILY_NAMES,
    HAN_GIVEN_NAMES,
    MALE,
    CONSONANTS_AND_VOWELS,
    STEM_SUFFIXES,
    SYLLABLES,
)
from oddsmith.storage import MaterializeFn

# Candidates per entity in each round. Later rounds have fewer entities and fewer unused values.
ATTEMPTS_PER_ROUND = (6, 6, 12, 24, 48, 96)

# Values are permuted within rings of roughly this size, each processed by a single task.
RING_SIZE = 1_000

_DIGITS, _HEX_LETTERS = "0123456789", "abcdef"

# First code point and count of the CJK unified ideographs.
_FIRST_HAN, _N_HAN = 0x4E00, 20_902

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def assign_surrogates(
    parts: DataFrame, secret: bytes, keep: MaterializeFn
) -> DataFrame:
    """Return ``kind``, ``entity`` and a ``surrogate`` for each distinct entity in ``parts``."""
    entities = keep(
        parts.where(F.col("kind").isNotNull())
        .groupBy("kind", "entity")
        .agg(F.max("is_given").alias("is_given"), F.min("gender").alias("gender"))
    )
    used_values = entities.select("kind", F.col("entity").alias("surrogate"))
    pending, assignments = entities, []
    for round_no, n_attempts in enumerate(ATTEMPTS_PER_ROUND):
        first_attempt = sum(ATTEMPTS_PER_ROUND[:round_no])
        attempts = F.explode(
            F.sequence(F.lit(first_attempt), F.lit(first_attempt + n_attempts - 1))
        )
        message = F.concat_ws("\n", "kind", "entity", "attempt")
        seeded = _repartition_entities(pending).withColumn("attempt", attempts)
        seeded = seeded.withColumn(
            "seed", hmac_sha256(parts.sparkSession, secret, message)
        )
        candidate = F.when(F.col("kind") == NAME, _generate_name(round_no)).otherwise(
            _format_preserving_surrogate()
        )
        candidates = keep(
            seeded.select("kind", "entity", "attempt", candidate.alias("surrogate"))
        )
        available = candidates.join(used_values, ["kind", "surrogate"], "anti")
        first_available = F.min_by("surrogate", "attempt").alias("surrogate")
        proposals = available.groupBy("kind", "entity").agg(first_available)
        accepted = keep(
            proposals.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        )
        assignments.append(accepted)
        used_values = used_values.unionByName(accepted.drop("entity"))
        pending = keep(pending.join(accepted, ["kind", "entity"], "anti"))
        if pending.count() == 0:
            break
    else:
        assignments.append(_permute_within_format(pending, entities, secret, keep))
    return reduce(lambda acc, df: acc.unionByName(df), assignments)


def _repartition_entities(entities: DataFrame) -> DataFrame:
    """Repartition across all cores, as generating candidates is expensive for the data size."""
    n_cores = entities.sparkSession.sparkContext.defaultParallelism
    return entities.repartition(n_cores, "kind", "entity")


def _permute_within_format(
    pending: DataFrame, entities: DataFrame, secret: bytes, keep: MaterializeFn
) -> DataFrame:
    """Assign each pending entity the next real value in a keyed ring of same-format values.

    Earlier rounds never assign a real value, so these surrogates cannot collide with theirs.
    """

    def with_format(df: DataFrame) -> DataFrame:
        # With a constant seed, all values of the same format generate the same candidate.
        format_key = F.struct(
            "kind", _format_preserving_surrogate().alias("example")
        ).alias("format")
        return (
            _repartition_entities(df)
            .withColumn("seed", F.lit(""))
            .select("kind", "entity", format_key)
        )

    formats = keep(with_format(entities))
    pending_formats = with_format(pending).select("format")
    format_counts = (
        formats.groupBy("format").count().join(pending_formats.distinct(), "format")
    )
    saturated_formats = LookupTable(
        format_counts.withColumnRenamed("format", "key"), keep
    )
    members = saturated_formats.matching(formats, F.col("format"), "count")
    members = members.withColumn(
        "seed", hmac_sha256(entities.sparkSession, secret, F.col("entity"))
    )
    ring_id = F.pmod(F.xxhash64("seed"), F.ceil(F.col("count") / RING_SIZE))
    ring_window = Window.partitionBy("format", ring_id).orderBy("seed")
    next_entity = F.coalesce(
        F.lead("entity").over(ring_window), F.first("entity").over(ring_window)
    )
    paired = members.withColumn("other", next_entity).join(
        pending, ["kind", "entity"], "semi"
    )
    is_singleton = F.col("other") == F.col("entity")
    surrogate = F.when(is_singleton, F.raise_error("No surrogate is left.")).otherwise(
        F.col("other")
    )
    return paired.select("kind", "entity", surrogate.alias("surrogate"))


def hmac_sha256(spark: SparkSession, secret: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of a string column.

    The key is read through a scalar subquery on an in-memory table, because a literal would leak
    into query plans and logs.
    """
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    padded_key = key.ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        create_local_dataframe(
            spark, [(bytes(byte ^ pad for byte in padded_key),)], "key binary"
        ).scalar()
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def render_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Format a surrogate with the same separators and case as the original mention."""
    separators = get_separators(kind)

    def append_character(acc: Column, character: Column) -> Column:
        next_char = F.substring(surrogate, acc["used"] + 1, 1)
        cased = F.when(character != F.lower(character), F.upper(next_char)).otherwise(
            next_char
        )
        is_separator = F.contains(separators, character)
        return F.struct(
            F.concat(
                acc["text"], F.when(is_separator, character).otherwise(cased)
            ).alias("text"),
            (acc["used"] + F.when(is_separator, 0).otherwise(1)).alias("used"),
        )

    formatted = F.aggregate(
        to_char_array(value),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        append_character,
        lambda acc: F.concat(acc["text"], F.substr(surrogate, acc["used"] + 1)),
    )
    cased_name = F.when(value == F.upper(value), F.upper(surrogate)).otherwise(
        F.initcap(surrogate)
    )
    return (
        F.when(kind == SECRET, surrogate)
        .when(kind == NAME, cased_name)
        .otherwise(formatted)
    )


def _format_preserving_surrogate() -> Column:
    """Generate a value in the same format as the row's ``entity``, using its ``seed``."""
    kind = F.col("kind")

    def fix_check_digits(candidate: Column) -> Column:
        corrected = F.when(kind == "card", _to_valid_card_number(candidate)).when(
            kind == "iban", _to_valid_iban(candidate)
        )
        return F.coalesce(corrected, candidate)

    is_hex_key = (kind == SECRET) & F.col("entity").rlike(r"^\p{XDigit}{8,}+\z")
    substituted = bind_once(is_hex_key | (kind == "ipv6"), _substitute_characters)
    return F.when(kind == "ipv4", _generate_ipv4()).otherwise(
        bind_once(substituted, fix_check_digits)
    )


def _random_index(position: Column | int, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", F.lit(position)), F.lit(n_choices)).cast("int")


def _random_choice(position: Column | int, choices: Sequence[str]) -> Column:
    return F.get(
        F.split(F.lit(" ".join(choices).lower()), " "),
        _random_index(position, len(choices)),
    )


def _choose_by_script(
    text: Column, build_expr: Callable[[str], Column], scripts: Iterable[str]
) -> Column:
    """Select an expression by the text's Unicode script. Unlisted scripts fall back to Latin."""
    non_latin_scripts = [script for script in scripts if script != "Latin"]
    branches = [
        F.when(text.rlike(rf"\p{{Is{script}}}"), build_expr(script))
        for script in non_latin_scripts
    ]
    return F.coalesce(*branches, build_expr("Latin"))


def _substitute_characters(is_hex: Column) -> Column:
    """Replace digits with random digits, and letters with letters of the same script and case."""

    def replace_character(character: Column, position: Column) -> Column:
        letters = _choose_by_script(
            character, lambda script: F.lit(ALPHABETS[script]), ALPHABETS
        )
        letters = F.when(is_hex, _HEX_LETTERS).otherwise(letters)
        alphabet = (
            F.when(character.rlike(r"\p{N}"), _DIGITS)
            .when(character.rlike(r"\P{L}"), character)
            .when(character.rlike(r"\p{Lu}"), F.upper(letters))
            .otherwise(letters)
        )
        return bind_once(
            alphabet,
            lambda chars: F.substring(
                chars, _random_index(position, F.length(chars)) + 1, 1
            ),
        )

    return F.array_join(
        F.transform(to_char_array(F.col("entity")), replace_character), ""
    )


def _generate_ipv4() -> Column:
    """Generate an IPv4 address whose octets have the same digit counts as the original's."""

    def generate_octet(original: Column, position: Column) -> Column:
        width = F.length(original)
        return (
            F.when(width == 1, 1 + _random_index(position, 9))
            .when(width == 2, 10 + _random_index(position, 90))
            .otherwise(100 + _random_index(position, 155))
        ).cast("string")

    return F.array_join(F.transform(F.split("entity", r"\."), generate_octet), ".")


def _to_valid_card_number(digits: Column) -> Column:
    """Preserve the first digit, which identifies the network, and set a valid Luhn check digit."""
    body = F.concat(
        F.substring("entity", 1, 1), F.substring(digits, 2, F.length(digits) - 2)
    )
    check_digit = F.pmod(-luhn_remainder(F.concat(body, F.lit("0"))), F.lit(10))
    return F.concat(body, check_digit.cast("string"))


def _to_valid_iban(candidate: Column) -> Column:
    """Preserve the country code and recompute the check digits."""
    country = F.substring("entity", 1, 2)
    account = F.substr(candidate, F.lit(5))
    check_digits = 98 - iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_name(round_no: int) -> Column:
    """Generate a one-word name of the same role, script and gender. The pool grows each round."""
    entity = F.col("entity")
    known_gender = F.coalesce(
        *[
            F.when(entity.rlike(f"^(?:{'|'.join(names).lower()})$"), gender)
            for (_, gender), names in GIVEN_NAMES.items()
        ]
    )
    suffix_gender = F.when(entity.rlike(FEMALE_ENDING_PATTERN), FEMALE).otherwise(MALE)
    is_female = (
        F.coalesce(
            known_gender, F.when(F.col("is_given"), F.col("gender")), suffix_gender
        )
        == FEMALE
    )

    def choose_by_gender(choices: dict, script: str) -> Column:
        female, male = (
            _random_choice(0, choices[script, gender]) for gender in (FEMALE, MALE)
        )
        return F.when(is_female, female).otherwise(male)

    def generate_given_name(script: str) -> Column:
        if not round_no:
            return choose_by_gender(GIVEN_NAMES, script)
        sounds = [
            _random_choice(position, choices)
            for position, choices in enumerate(
                CONSONANTS_AND_VOWELS[script] * (round_no + 1), 1
            )
        ]
        return F.concat(*sounds, choose_by_gender(GIVEN_NAME_ENDINGS, script))

    def generate_family_name(script: str, ending: Column | None = None) -> Column:
        female, male = FAMILY_NAME_ENDINGS[script]
        ending = F.when(is_female, female).otherwise(male) if ending is None else ending
        return F.concat(
            *[
                _random_choice(position, SYLLABLES[script])
                for position in range(round_no + 2)
            ],
            ending,
        )

    is_stem = entity.rlike(f"(?:{'|'.join(STEM_SUFFIXES)})$")
    is_given = F.col("is_given")
    return (
        F.when(entity.rlike(r"^\p{IsHan}"), _generate_han_name(round_no))
        .when(is_stem, generate_family_name("Cyrillic", F.substring(entity, -2, 2)))
        .when(
            is_given | known_gender.isNotNull(),
            _choose_by_script(entity, generate_given_name, CONSONANTS_AND_VOWELS),
        )
        .otherwise(_choose_by_script(entity, generate_family_name, SYLLABLES))
    )


def _generate_han_name(round_no: int) -> Column:
    """Generate a Chinese name of the same length. Later rounds use more arbitrary ideographs."""
    entity, (female, male) = F.col("entity"), (
        HAN_GIVEN_NAMES[gender] for gender in (FEMALE, MALE)
    )
    is_female = F.coalesce(F.col("gender") == FEMALE, entity.rlike(f"[{female}]"))

    def replace_character(_: Column, position: Column) -> Column:
        given_char = F.when(is_female, _random_choice(position, female)).otherwise(
            _random_choice(position, male)
        )
        common_char = F.when(
            position == 0, _random_choice(position, HAN_FAMILY_NAMES)
        ).otherwise(given_char)
        fallback_char = F.decode(
            F.unhex(F.hex(_FIRST_HAN + _random_index(position, _N_HAN))), "UTF-16BE"
        )
        last_common_round = (
            F.when(position == F.length(entity) - 1, 2)
            .when(position == 0, 1)
            .otherwise(0)
        )
        return F.when(last_common_round >= round_no, common_char).otherwise(
            fallback_char
        )

    return F.array_join(F.transform(to_char_array(entity), replace_character), "")
