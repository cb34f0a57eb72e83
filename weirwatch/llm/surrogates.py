"""Pseudonymization of personal data (PII) with keyed, format-preserving surrogates.

An *entity* is a mention normalized for case and separators, so all variants of a number or address
get the same surrogate throughout the corpus. One surrogate is generated per entity and then
formatted to match each mention. Everything is implemented with DataFrame expressions.
"""

from __future__ import annotations

import hashlib
import itertools
import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm import entities
from weirwatch.llm.execution import (
    join_findings,
    restore_columns,
    row_key,
    salted_lookup_join,
)
from weirwatch.operators.execution import compute_once
from weirwatch.sources.folders import materialize

# A character is resampled from the alphabet of the first pattern it matches. Vowels map to vowels
# and consonants to consonants, so a word keeps its script and stays pronounceable.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{L}": string.ascii_lowercase,
}
HEX_DIGITS = "0123456789abcdef"

# After this many consecutive collisions, treat the format as exhausted and lengthen the surrogate.
DRAWS_PER_LENGTH = 8

# Prefixes and suffixes preserved in a mention: country codes, API key prefixes and name endings.
_KEPT_HEADS = {
    "phone": r"^\+\d{1,3}(?=\D)",
    "api_key": f"^(?:{entities.API_KEY_PREFIX})",
}
_KEPT_TAILS = {"family_name": f"(?iu)(?<=..)(?:{'|'.join(entities.GENDERED_ENDINGS)})$"}
_NUMBER_KINDS = ("card", "national_id", "phone", "iban")
_CASE_SENSITIVE_KINDS = ("api_key", "secret")
_SEPARATOR = "[^0-9A-Za-z]"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace each mention of the kinds in :data:`entities.ENTITY_PATTERNS` with a surrogate.

    Surrogates preserve length, script, case and separators. Given names keep their gender, family
    names their gendered ending and email addresses their top-level domain. Card and account numbers
    get valid check digits. All mentions of an entity share one surrogate, including a standalone
    given or family name in a document that contains the full name. Different entities get different
    surrogates, and none matches a real entity in the corpus, except that given names are permuted
    among themselves. ``key`` seeds the generation and is visible in the query plan.

    Returns every input row, with ``text`` rewritten and ``n_replaced`` added or overwritten. Texts
    without mentions, including null and empty ones, are unchanged. Long texts are not truncated,
    and duplicate rows and null ids are processed like any others.
    """
    mentions = materialize(find_mentions(docs), "mentions")
    surrogates = assign_surrogates(mentions.select("kind", "entity").distinct(), key)
    resolved = salted_lookup_join(
        mentions, surrogates, ["kind", "entity"], spread_by="row_key"
    )
    is_name = F.col("kind").isin(*entities.NAME_KINDS)
    replacements = resolved.groupBy("row_key").agg(
        F.sort_array(
            F.collect_set(F.struct("number", _format_surrogate().alias("text")))
        ).alias("new"),
        F.collect_set(F.when(is_name, F.col("mention"))).alias("names"),
    )
    text = F.col("text")
    n_replaced = F.coalesce(F.array_size("new"), F.lit(0))
    segments = F.split(text, entities.build_mention_pattern(F.col("names")))
    parts = F.zip_with(
        segments,
        "new.text",
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    rewritten = F.when(n_replaced > 0, F.array_join(parts, "")).otherwise(text)
    return restore_columns(
        join_findings(docs, replacements, mentions),
        docs,
        text=rewritten,
        n_replaced=n_replaced,
    )


def derive_corpus_key(docs: DataFrame) -> str:
    """Derive a key that can only be reproduced from the complete unredacted corpus."""
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), "text").cast("decimal(38,0)"))
        for salt in range(2)
    )
    return _digest(*map(str, docs.agg(*hash_sums).first()))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each ``mention`` with ``row_key``, ``number`` (order in the text), ``kind`` and ``entity``."""
    keyed = docs.select(row_key().alias("row_key"), F.col("text").cast("string"))
    keyed = keyed.filter(F.col("text").rlike(entities.PREFILTER_PATTERN))
    with_matches = compute_once(
        keyed, "found", F.regexp_extract_all("text", F.lit(entities.MENTION_PATTERN), 0)
    )
    names = F.filter(
        "found",
        lambda mention: entities.classify_mention(mention).isin(*entities.NAME_KINDS),
    )
    with_names = compute_once(with_matches, "names", F.array_distinct(names))
    with_standalone_names = F.regexp_extract_all(
        "text", entities.build_mention_pattern(F.col("names")), 0
    )
    all_matches = F.when(F.size("names") > 0, with_standalone_names).otherwise(
        F.col("found")
    )
    mentions = with_names.select(
        "row_key", F.posexplode(all_matches).alias("number", "mention")
    )
    mentions = compute_once(
        mentions, "kind", entities.classify_mention(F.col("mention"))
    )
    return mentions.withColumn("entity", _normalize_entity())


def assign_surrogates(distinct_entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``entity``.

    Each attempt generates one candidate per entity. A candidate is rejected if it matches a real
    entity or is already assigned, and collisions are resolved in favour of the smallest entity.
    Unassigned entities are retried until none remain.
    """
    distinct_entities = materialize(distinct_entities, "entities")
    is_given_name = F.col("kind") == "given_name"
    permuted = _given_name_permutation(key)[F.col("entity")]
    assignments = [
        distinct_entities.filter(is_given_name).withColumn("surrogate", permuted)
    ]
    reserved = distinct_entities.select("kind", F.col("entity").alias("surrogate"))
    pending = distinct_entities.filter(~is_given_name)
    for attempt in itertools.count():
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        # Reserved values get an empty entity, which sorts first and so blocks colliding candidates.
        candidates = _generate_surrogates(pending, key, attempt).unionByName(
            reserved.withColumn("entity", F.lit(""))
        )
        accepted = candidates.groupBy("kind", "surrogate").agg(
            F.min("entity").alias("entity")
        )
        accepted = materialize(accepted.filter(F.col("entity") != ""), "surrogates")
        assignments.append(accepted)
        reserved = reserved.unionByName(accepted.drop("entity"))
        pending = materialize(
            pending.join(accepted, ["kind", "entity"], "left_anti"), "pending"
        )


def _digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def _lookup_by_kind(values: Mapping[str, Column], default: Column) -> Column:
    cases = (F.when(F.col("kind") == kind, value) for kind, value in values.items())
    return F.coalesce(*cases, default)


def _split_characters(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _split_mention() -> tuple[Column, Column, Column]:
    """Split a mention into its preserved prefix, the body to replace and its preserved suffix."""
    prefix, suffix = (
        _lookup_by_kind(
            {kind: F.regexp_extract("mention", patterns[kind], 0) for kind in patterns},
            F.lit(""),
        )
        for patterns in (_KEPT_HEADS, _KEPT_TAILS)
    )
    length = F.length("mention") - F.length(prefix) - F.length(suffix)
    return prefix, F.substring("mention", F.length(prefix) + 1, length), suffix


def _normalize_entity() -> Column:
    body = _split_mention()[1]
    is_number = F.col("kind").isin(*_NUMBER_KINDS)
    stripped = F.when(is_number, F.regexp_replace(body, _SEPARATOR, "")).otherwise(body)
    return F.when(F.col("kind").isin(*_CASE_SENSITIVE_KINDS), body).otherwise(
        F.lower(stripped)
    )


def _format_surrogate() -> Column:
    """Format ``surrogate`` with the prefix, suffix, separators and case of ``mention``."""
    prefix, body, suffix = _split_mention()
    # A slot is one character of the entity plus any preceding separators.
    slot_pattern = F.when(
        F.col("kind").isin(*_NUMBER_KINDS), f"{_SEPARATOR}*+."
    ).otherwise(".")

    def fill_slot(slot: Column, replacement: Column) -> Column:
        cased = F.when(slot.rlike(r"\p{Lu}$"), F.upper(replacement)).otherwise(
            replacement
        )
        return F.concat_ws("", F.left(slot, F.length(slot) - 1), cased)

    slots = F.zip_with(
        F.regexp_extract_all(body, slot_pattern, 0),
        _split_characters("surrogate"),
        fill_slot,
    )
    return F.concat(prefix, F.array_join(slots, ""), suffix)


def _given_name_permutation(key: str) -> Column:
    """Map each given name to the next of the same script and gender, in a key-dependent cycle."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            (name.lower() for name in names), key=lambda name: _digest(key, name)
        )
        pairs += zip(cycle, cycle[1:] + cycle[:1])
    return F.create_map(*(F.lit(name) for pair in pairs for name in pair))


def _generate_surrogates(pending: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add a candidate ``surrogate`` derived deterministically from the key, entity and attempt."""
    seed = F.sha2(
        F.concat_ws("\n", "kind", "entity", F.lit(attempt), F.lit(_digest(key))), 256
    )
    num_expansions = attempt // DRAWS_PER_LENGTH
    padding = F.when(F.col("kind").isin("email", "family_name"), "ba").otherwise("0")
    is_hex = F.col("kind").isin("secret", "ipv6_address") & F.col("entity").rlike(
        "^[0-9A-Fa-f:]+$"
    )
    seeded = compute_once(pending, "seed", seed).withColumn("is_hex", is_hex)

    def random_below(limit: Column | int, position: Column) -> Column:
        return F.pmod(F.xxhash64("seed", position), limit)

    def resample_character(original: Column, position: Column) -> Column:
        def sample_from(alphabet: str) -> Column:
            return F.substring(
                F.lit(alphabet),
                random_below(len(alphabet), position).cast("int") + 1,
                1,
            )

        cases = (
            F.when(original.rlike(pattern), sample_from(ALPHABETS[pattern]))
            for pattern in ALPHABETS
        )
        return F.coalesce(
            F.when(F.col("is_hex") & (original != ":"), sample_from(HEX_DIGITS)),
            *cases,
            original,
        )

    def resample_octet(original: Column, position: Column) -> Column:
        if num_expansions:
            return random_below(256 * num_expansions, position).cast("string")
        low, size = (
            F.lit(bounds)[F.length(original) - 1]
            for bounds in ([1, 10, 100], [9, 90, 155])
        )
        return (low + random_below(size, position)).cast("string")

    template = _split_characters(
        F.concat(F.repeat(padding, num_expansions), F.lower("entity"))
    )
    resampled = compute_once(
        seeded, "drawn", F.array_join(F.transform(template, resample_character), "")
    )
    top_level_domain = F.substring_index("entity", ".", -1)
    formats = {
        "email": F.concat(F.regexp_replace("drawn", "[^.]+$", ""), top_level_domain),
        "ip_address": F.array_join(
            F.transform(F.split("entity", r"\."), resample_octet), "."
        ),
        "card": _with_luhn_digit(F.overlay("drawn", F.left("entity", F.lit(1)), 1)),
        "iban": _with_iban_digits(
            F.left("entity", F.lit(2)), F.substr("drawn", F.lit(5))
        ),
    }
    return resampled.select(
        "kind", "entity", _lookup_by_kind(formats, F.col("drawn")).alias("surrogate")
    )


def _with_luhn_digit(digits: Column) -> Column:
    """Replace the last digit with the Luhn check digit of the preceding digits."""

    def luhn_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).try_cast("int")

    body = F.left(digits, F.length(digits) - 1)
    values = F.transform(_split_characters(F.reverse(body)), luhn_value)
    total = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.concat(body, F.pmod(-total, 10).cast("string"))


def _with_iban_digits(country: Column, account: Column) -> Column:
    """Build an IBAN from the country code, two computed ISO 7064 check digits and the account."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return (
            F.concat(acc.cast("string"), F.conv(character, 36, 10)).try_cast("int") % 97
        )

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
