"""All names, addresses, numbers and keys in these tests are synthetic."""

import re

import pytest

from tests.llm.conftest import EDGE_CASE_DOCS, generate_text, sorted_rows
from weirwatch.llm import entities, surrogates

TEXTS_WITHOUT_PII = [
    "Version 2.0 of 3.14.15.92.65 costs 1,240.50 on 2025-01-13 at 12:30, see item 123456.",
    "The Apache License. Public License. Annabel Lee met the key = value pair @ noon.",
]
TEXTS = {
    1: "Write to Jo.Doe7@mail.example.org, or JO.DOE7@MAIL.EXAMPLE.ORG!! Host 10.120.3.254.",
    2: "Call +1 (017) 555-7713 or 017-555-7713; jo.doe7@mail.example.org",
    3: "Card 4111 1111 1111 1111 is 4111-1111-1111-1111, id 078-05-1120",
    4: 'token = "04dbebab91ab85687d33eeaaf9ac699e" and DE89 3704 0044 0532 0130 00',
    5: "Anna Schmidt met Peter O'Neill. Mrs Schmidt left, "
    "and Anna phoned Dr. Kowalska. O'Neill stayed.",
    6: "Иван Петров и Ольга Петрова; Ελένη Παπαδοπούλου",
    7: f"{generate_text(1, 30_000)} last@example.com",
}


@pytest.fixture(scope="module")
def result(spark):
    rows = [
        *TEXTS.items(),
        *EDGE_CASE_DOCS,
        *enumerate(TEXTS_WITHOUT_PII, 20),
        (2, TEXTS[2]),
        (None, TEXTS[3]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    colliding_columns_df = docs.selectExpr(
        "*", "'clash' AS n_replaced", "'kept' AS names", "'kept' AS doc"
    )
    return surrogates.replace_personal_data(colliding_columns_df, "test key").collect()


@pytest.fixture(scope="module")
def new(result):
    return {row.doc_id: row.text for row in result if row.n_replaced}


def shape(text):
    for pattern, placeholder in ((r"\d", "9"), ("[a-z]", "a"), ("[A-Z]", "A")):
        text = re.sub(pattern, placeholder, text)
    return text


def test_preserves_rows_without_pii_and_extra_columns(result):
    unchanged_rows = [(row.doc_id, row.text) for row in result if not row.n_replaced]
    assert sorted_rows(unchanged_rows) == sorted_rows(
        [*EDGE_CASE_DOCS, *enumerate(TEXTS_WITHOUT_PII, 20)]
    )
    assert {(row.names, row.doc) for row in result} == {("kept", "kept")}
    counts = sorted_rows(
        (row.doc_id, row.n_replaced) for row in result if row.n_replaced
    )
    assert counts == [
        (1, 3),
        (2, 3),
        (2, 3),
        (3, 3),
        (4, 2),
        (5, 8),
        (6, 6),
        (7, 1),
        (None, 3),
    ]


def test_replaces_values_and_preserves_formats(new):
    for doc_id in (1, 2, 3, 7):
        assert shape(new[doc_id]) == shape(TEXTS[doc_id])
    for value in (
        "doe7@",
        "10.120.3.254",
        "555-7713",
        "1111 1111",
        "078-05",
        "04dbebab",
        "0532 0130",
        "last@",
    ):
        assert not any(value in text.lower() for text in new.values())
    assert new[7].startswith(generate_text(1, 30_000)) and new[7].endswith(".com")
    assert all(int(octet) < 256 for octet in new[1].split()[-1].split(".")[:4])
    assert re.match(r'token = "[0-9a-f]{32}" and DE\d\d( \d{4}){4} \d\d$', new[4])


def test_replaces_ipv6_addresses_and_api_keys(corpus):
    text = (
        "2001:db8::8a2e:370 and std::vector at 12:30:45 use sk-madeUp0123456789madeUp"
    )
    (row,) = surrogates.replace_personal_data(corpus([(1, text)]), "test key").collect()
    hex_groups = "[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}"
    assert re.fullmatch(
        rf"{hex_groups} and std::vector at 12:30:45 use sk-\w{{22}}", row.text
    )
    assert row.n_replaced == 2 and "8a2e" not in row.text and "madeUp" not in row.text


def test_check_digits_are_valid(new):
    digits = [int(digit) for digit in new[3][5:24].replace(" ", "")]
    assert digits[0] == 4
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0
    iban_digits = new[4].partition(" and DE")[2].replace(" ", "")
    assert int(f"{iban_digits[2:]}1314{iban_digits[:2]}") % 97 == 1


def test_mentions_of_same_entity_get_same_surrogate(new):
    addresses = re.findall(r"[\w.]+@[\w.]+", new[1] + " " + new[2])
    assert len(addresses) == 3 and len({address.lower() for address in addresses}) == 1
    assert re.match(r"Call \+1 \((\d+)\) ([\d-]+) or \1-\2;", new[2])
    assert (
        re.match(r"Card (\d+) (\d+) (\d+) (\d+) is \1-\2-\3-\4,", new[3])
        and new[None] == new[3]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    female_name, family_name, male_name, _ = re.fullmatch(
        r"(\w+) (\w{7}) met (\w+) ([A-Z]'[A-Z]\w{4})\. Mrs \2 left, "
        r"and \1 phoned Dr\. \w+ska\. \4 stayed\.",
        new[5],
    ).groups()
    assert (
        female_name in set(entities.GIVEN_NAMES["latin", "female"]) - {"Anna"}
        and family_name != "Schmidt"
    )
    assert male_name in set(entities.GIVEN_NAMES["latin", "male"]) - {"Peter"}
    male_name, stem, female_name, greek_name = re.fullmatch(
        r"(\w+) ([А-Я][а-я]{3})ов и (\w+) \2ова; (\w+) [Α-Ω][α-ω]+ου", new[6]
    ).groups()
    assert male_name in entities.GIVEN_NAMES["cyrillic", "male"] and stem != "Петр"
    assert female_name in entities.GIVEN_NAMES["cyrillic", "female"]
    assert greek_name in entities.GIVEN_NAMES["greek", "female"]


def test_replaces_multi_part_names(corpus):
    expected_patterns = {
        "Mr. Xavier Dupont came. Then Dupont left.": r"Mr\. \w{6} (\w{6}) came\. Then \1 left\.",
        "John Quincy Marlow spoke": r"\w+ \w{6} \w{6} spoke",
        "ask Dr. J. Whitlock": r"ask Dr\. J\. \w{8}",
        "Anna van der Meulen and Anna": r"(\w+) van der \w{6} and \1",
        "Carmen Ortega de la Vega. Next": r"\w+ \w{6} de la \w{4}\. Next",
    }
    original_names = "Xavier|Dupont|Quincy|Marlow|Whitlock|Meulen|Ortega|Vega"
    rows = surrogates.replace_personal_data(
        corpus(list(enumerate(expected_patterns))), "test key"
    ).collect()
    for row, pattern in zip(sorted(rows), expected_patterns.values(), strict=True):
        assert re.fullmatch(pattern, row.text) and not re.search(
            original_names, row.text
        )


def test_surrogates_are_unique_in_small_value_space(spark):
    original_ips = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 6)
    ]
    entities_df = spark.createDataFrame(
        [("ip_address", text) for text in original_ips], "kind string, entity string"
    )
    assignments = surrogates.assign_surrogates(entities_df, "test key").collect()
    assert sorted(row.entity for row in assignments) == original_ips
    assert len({row.surrogate for row in assignments} - set(original_ips)) == len(
        original_ips
    )


def test_surrogate_length_increases_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "DRAWS_PER_LENGTH", 1)
    entities_df = spark.createDataFrame(
        [("family_name", vowel) for vowel in "aeiou"], "kind string, entity string"
    )
    surrogate_values = {
        row.surrogate
        for row in surrogates.assign_surrogates(entities_df, "test key").collect()
    }
    assert len(surrogate_values) == 5 and min(map(len, surrogate_values)) > 1


def test_surrogates_are_deterministic_per_key(corpus, new):
    def pseudonymize(key):
        return (
            surrogates.replace_personal_data(corpus([(1, TEXTS[1])]), key).first().text
        )

    assert pseudonymize("test key") == new[1] != pseudonymize("another key")
    assert surrogates.derive_corpus_key(
        corpus([(1, "a")])
    ) != surrogates.derive_corpus_key(corpus([(1, "b")]))


def test_patterns_handle_long_repetitive_text(corpus):
    texts = [
        "a" * 200_000 + "@",
        "1" * 200_000,
        "a." * 100_000 + "@b",
        "Anna " + "B-" * 100_000,
    ]
    assert surrogates.find_mentions(corpus(list(enumerate(texts)))).count() == 0


def test_empty_table(corpus):
    assert (
        surrogates.replace_personal_data(
            corpus([]), surrogates.derive_corpus_key(corpus([]))
        ).collect()
        == []
    )
