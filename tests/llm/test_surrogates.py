"""Tests for PII pseudonymisation. All names, addresses, numbers and keys defined here are synthetic."""

import re
from itertools import product

import pytest

from aeromart.llm import surrogates
from aeromart.llm.entities import GIVEN_NAMES
from aeromart.llm.queries import pseudonymised_documents, read_table
from aeromart.llm.surrogates import (
    assign_surrogates,
    find_mentions,
    replace_personal_data,
)
from tests.llm.support import LONG_TEXT, documents, create_edge_case_documents
from tests.support import create_dataframe, get_physical_plan, rows

TEXTS = {
    "email": "ann.lee7@mail.example.org, or ANN.LEE7@MAIL.EXAMPLE.ORG.",
    "scripts": "иван@почта.рф 王小明@example.cn",
    "phone": "+1 (212) 555-0147, 212.555.0147, +44 20 7946 0958",
    "card": "4111 1111 1111 1111, 4111111111111111",
    "account": "GB82 WEST 1234 5698 7654 32, GB82WEST12345698765432, NO93 8601 1117 947, BE68 5390 0754 7034 ONLY",
    "numbers": "192.0.2.17, 078-05-1120",
    "people": "Maria Oberg met Dr. Peter Oberg. Later Maria thanked Oberg.",
    "elsewhere": "Ms. Oberg wrote to ann.lee7@mail.example.org",
    "parts": "John F. Oberg saw Dr. O'Tarran and Anna van der Molk in Lisbon. Molk left. Then Tarran did.",
    "russian": "Ольга Смирнова",
    "greek": "Νίκος Παππάς",
    "clean": "Version 2.0 of 1.2.3.4.5 costs 1234 on 2015-01-03. The Long Road. Maria alone. RS23 2000 PLUS",
    "long": f"{LONG_TEXT} 192.0.2.17",
}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def new(spark):
    pseudonymised_rows = rows(
        replace_personal_data(documents(spark, TEXTS.values()), "one key"),
        "doc_id",
        "text",
    )
    return {name: text for name, (_, text) in zip(TEXTS, pseudonymised_rows)}


@pytest.mark.parametrize("name", ["email", "phone", "card", "account", "numbers"])
def test_replaces_values_and_preserves_format(new, name):
    assert shape(new[name]) == shape(TEXTS[name])
    assert all(original not in new[name] for original in TEXTS[name].split(", "))


def test_surrogates_are_consistent_across_formats_and_documents(new):
    lower_email, upper_email = new["email"].removesuffix(".").split(", or ")
    assert (
        lower_email.upper() == upper_email
        and lower_email.endswith(".org")
        and new["elsewhere"].endswith(lower_email)
    )
    international_phone, national_phone, uk_phone = new["phone"].split(", ")
    assert extract_digits(international_phone) == "1" + extract_digits(
        national_phone
    ) and uk_phone.startswith("+44 ")
    assert new["long"] == f"{LONG_TEXT} {new['numbers'].split(', ')[0]}"


def test_card_surrogate_preserves_network_and_passes_luhn_check(new):
    spaced, unspaced = new["card"].split(", ")
    assert extract_digits(spaced) == unspaced and unspaced.startswith("41")
    assert (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(unspaced[::-1])
        )
        % 10
        == 0
    )


def test_iban_surrogate_preserves_country_and_has_valid_check_digits(new):
    ibans = new["account"].removesuffix(" ONLY").replace(" ", "").split(",")
    assert [iban[:2] for iban in ibans] == ["GB", "GB", "NO", "BE"] and ibans[
        0
    ] == ibans[1]
    for iban in ibans:
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met Dr\. (\w+) \2\. Later \1 thanked \2\.", new["people"]
    ).groups()
    assert female_name in set(GIVEN_NAMES["latin", "female"]) - {"Maria"}
    assert male_name in set(GIVEN_NAMES["latin", "male"]) - {"Peter"}
    assert (
        surname != "Oberg"
        and shape(surname) == "Aaaaa"
        and new["elsewhere"].startswith(f"Ms. {surname} ")
    )
    assert (
        re.fullmatch(r"(\w+) (?!Смирн)[А-Я][а-я]{4}ова", new["russian"])[1]
        in GIVEN_NAMES["cyrillic", "female"]
    )
    assert (
        re.fullmatch(r"(\w+) (?!Παππ)[Α-Ω][α-ω]{3}[αά]ς", new["greek"])[1]
        in GIVEN_NAMES["greek", "male"]
    )
    assert re.fullmatch(
        r"(?!иван)[а-я]{4}@[а-я]{5}\.рф (?!王小明)[一-鿿]{3}@[a-z]{7}\.cn",
        new["scripts"],
    )


def test_replaces_names_containing_initials_and_particles(new):
    pattern = r"(\w+) F\. (\w+) saw Dr\. O'(\w+) and (\w+) van der (\w+) in Lisbon\. \5 left\. Then \3 did\."
    surrogate_names, original_names = (
        re.fullmatch(pattern, texts["parts"]).groups() for texts in (new, TEXTS)
    )
    assert all(
        surrogate != name for surrogate, name in zip(surrogate_names, original_names)
    )
    assert new["elsewhere"].startswith(f"Ms. {surrogate_names[1]} ")


def test_finds_all_names_in_long_document(spark):
    names = ["Z" + "".join(letters) for letters in product("bdkmtaeiou", repeat=5)]
    docs_df = documents(spark, [" ".join(f"Dr. {name}, Room 1." for name in names)])
    assert rows(find_mentions(docs_df), "place", "mention") == [
        (3 * n + 1, name) for n, name in enumerate(names)
    ]


def test_supports_custom_given_names(spark):
    given_names = {
        ("latin", "female"): ["Sigrún", "Helga"],
        ("latin", "male"): ["Einar", "Björn"],
    }
    [(text,)] = rows(
        replace_personal_data(
            documents(spark, ["Helga Valdóttir, Einar Valson"]), "key", given_names
        ),
        "text",
    )
    assert re.fullmatch(r"Sigrún (?!Val)\w{3}dóttir, Björn (?!Val)\w{3}son", text)


@pytest.mark.parametrize("names", [["Helga"], ["Helga", "HELGA"], ["Helga", ".*"]])
def test_rejects_given_names_without_valid_substitutes(spark, names):
    with pytest.raises(ValueError, match="given names"):
        replace_personal_data(documents(spark, []), "key", {("latin", "female"): names})


def test_text_without_pii_is_unchanged(new):
    assert new["clean"] == TEXTS["clean"]


def test_surrogates_are_deterministic_per_key(spark, new):
    docs_df = documents(spark, [TEXTS["email"]])
    same_key_rows, other_key_rows = (
        rows(replace_personal_data(docs_df, key), "text")
        for key in ("one key", "another key")
    )
    assert same_key_rows == [(new["email"],)] != other_key_rows


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "ATTEMPTS_IN_FORMAT", 2)
    names = {consonant + vowel for consonant in "bcdfghjklmnprs" for vowel in "aeiou"}
    entities_df = create_dataframe(
        spark, "kind string, value string", [("name", name) for name in names]
    )
    assignments = rows(assign_surrogates(entities_df, "key"), "value", "surrogate")
    assert [value for value, _ in assignments] == sorted(names)
    assert len({surrogate for _, surrogate in assignments} - names) == len(names)


def test_preserves_edge_case_rows(spark):
    pii_df = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(None, "192.0.2.17")] * 2 + [(6, "at 192.0.2.17")],
    )
    docs_df = (
        create_edge_case_documents(spark)
        .unionByName(pii_df, allowMissingColumns=True)
        .selectExpr("*", "'old' AS n_mentions")
    )
    pseudonymised_df = replace_personal_data(docs_df, "key")
    assert pseudonymised_df.columns == docs_df.columns
    assert rows(pseudonymised_df.filter("n_mentions = 0"), "doc_id", "text") == rows(
        create_edge_case_documents(spark), "doc_id", "text"
    )
    [(surrogate_ip,), duplicate_row, prefixed_row] = rows(
        pseudonymised_df.filter("n_mentions = 1"), "text"
    )
    assert surrogate_ip != "192.0.2.17" and (duplicate_row, prefixed_row) == (
        (surrogate_ip,),
        (f"at {surrogate_ip}",),
    )
    assert rows(replace_personal_data(documents(spark, []), "key")) == []


def test_query_replaces_all_pii_and_preserves_other_text_without_python_udf(
    spark, data_dir
):
    pii_pattern = (
        r"[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    pseudonymised_df = pseudonymised_documents(spark, data_dir)
    docs_df = read_table(spark, data_dir, "documents")
    assert not re.search("Python|Arrow", get_physical_plan(pseudonymised_df))
    for (_, original_text), (_, text, mention_count) in zip(
        rows(docs_df, "doc_id", "text"), rows(pseudonymised_df), strict=True
    ):
        pii_values = re.findall(pii_pattern, original_text)
        assert mention_count == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert re.split(pii_pattern, text) == re.split(pii_pattern, original_text)
