"""Java regex patterns for detecting PII and secrets in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. A person's name is detected when one of these, or a
# title, precedes a capitalised word.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Isabel Jane Jennifer "
        "Jessica Julia Karen Laura Linda Lucía Margaret Maria Mary Monika Nathalie Olivia "
        "Patricia Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier "
        "John José Joseph Juan Jürgen Klaus Manuel Matthew Michael Miguel Paul Peter Philippe "
        "Pierre Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Particles that precede a family name. They are not identifying, so they are left unchanged.
NAME_PARTICLES = "da|de|de la|del|della|di|du|van|van den|van der|von|von der"

# Gender-specific suffixes of Slavic and Greek family names.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ski ska ος ου ης η ας".split()

# API key prefixes of some widely used services.
API_KEY_PREFIX = "AKIA|ghp_|sk-|xoxb-"

_WORD_START = r"(?<![a-z\p{Ll}\p{Lu}\p{N}])"
_WORD_END = r"(?![\p{Ll}\p{Lu}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = "|".join(TITLES)
_FAMILY_NAME = rf"(?!(?:{_TITLE}){_WORD_END})\p{{Lu}}[\p{{Ll}}\p{{Lu}}]{{0,40}}+"
_FAMILY_NAME += r"(?:['’-]\p{Lu}[\p{Ll}\p{Lu}]{1,40}+){0,2}+(?<=\p{L}\p{L})"
# Optional parts between a given name or title and a family name: an initial or middle name, then
# a particle.
_MIDDLE_NAME = rf"(?: \p{{Lu}}(?:\.|\p{{Ll}}{{1,15}}))?(?: (?:{NAME_PARTICLES}))?"
_FAMILY_NAME_PREFIX = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:{_GIVEN_NAME}|(?:{_TITLE})\.?){_MIDDLE_NAME}"
)
_SECRET_CHAR = r"[A-Za-z0-9_+/-]"
_SECRET_LABEL = r"(?i:token|secret|passwd|password|key)[\x22']? {0,3}[:=] {0,3}[\x22']?"

# Maps each entity kind to (left context, entity, right context). The first matching kind wins.
# Every repeated group is bounded to avoid quadratic runtime and stack overflows on long texts.
ENTITY_PATTERNS = {
    "email": (
        "",
        r"[a-z\p{Ll}\p{Lu}\d][a-z\p{Ll}\p{Lu}\d._%+-]{0,63}+@"
        r"(?:[\p{Ll}\p{Lu}\d-]{1,63}+\.){1,8}[\p{Ll}\p{Lu}]{2,24}+",
        "",
    ),
    "ip_address": (r"(?=\d)(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.\d)"),
    "ipv6_address": (
        r"(?=[2-3fF][0-9A-Fa-f]{3}:)(?=.{0,3}\d)",
        rf"{_HEXTET}(?::{_HEXTET}){{7}}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
        "",
    ),
    "card": (
        r"(?=\d)(?<!\d\.)",
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        "",
    ),
    "national_id": ("", r"\d{3}-\d\d-\d{4}", ""),
    "phone": (
        r"(?=[\d(+])",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\d){7,12}",
        "",
    ),
    "iban": ("", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?", ""),
    "api_key": (
        "",
        rf"(?:{API_KEY_PREFIX})(?={_SECRET_CHAR}{{0,64}}\d){_SECRET_CHAR}{{16,256}}+",
        "",
    ),
    "given_name": (r"(?=\p{Lu})", _GIVEN_NAME, rf"(?={_MIDDLE_NAME} {_FAMILY_NAME})"),
    "family_name": (
        rf"(?=\p{{Lu}})(?<= )(?<={_FAMILY_NAME_PREFIX} )",
        _FAMILY_NAME,
        "",
    ),
    "secret": (
        rf"(?<=[\x22':=]|[:=] )(?={_SECRET_CHAR}{{0,64}}\d)(?<={_SECRET_LABEL})",
        rf"{_SECRET_CHAR}{{8,4096}}+",
        "",
    ),
}
NAME_KINDS = ("given_name", "family_name")

_ANY_ENTITY = "|".join(
    f"{before}(?:{body}){after}" for before, body, after in ENTITY_PATTERNS.values()
)
MENTION_PATTERN = f"{_WORD_START}(?:{_ANY_ENTITY}){_WORD_END}"

# Any text with a mention contains a digit, an at sign, a given name or a title. Scanning for
# these is several times cheaper than trying every entity pattern at each word.
PREFILTER_PATTERN = rf"[\d@\p{{Lu}}](?<=(?=[\d@]|{_GIVEN_NAME}|{_TITLE}).)"


def build_mention_pattern(name_parts: Column) -> Column:
    """Extend :data:`MENTION_PATTERN` to also match ``name_parts`` as whole words."""
    extended_pattern = F.concat(
        F.lit(f"{MENTION_PATTERN}|{_WORD_START}(?:"),
        F.array_join(F.sort_array(name_parts, asc=False), "|"),
        F.lit(f"){_WORD_END}"),
    )
    return F.when(F.size(name_parts) > 0, extended_pattern).otherwise(MENTION_PATTERN)


def classify_mention(mention: Column) -> Column:
    """Return the entity kind of a string matched by :func:`build_mention_pattern`."""
    matches = (
        F.when(mention.rlike(f"^(?:{body})$"), kind)
        for kind, (_, body, _) in ENTITY_PATTERNS.items()
    )
    return F.coalesce(*matches)
