"""Tests for PII pseudonymisation. All names, addresses, numbers and secrets are synthetic."""

import base64
import hmac
import ipaddress
import re
from random import Random

import pytest

from hazeline.llm.privacy.entities import GIVEN_NAMES
from hazeline.llm.privacy.lookalikes import hmac_sha256
from hazeline.llm.privacy.surrogates import (
    pseudonymised_documents,
    replace_personal_data,
)
from tests.comparing import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.rows import evaluate_expression, collect_sorted, stored_rows

PII_MENTIONS = {
    "Jo.Doe42@mail.example.org": "email",
    "иван@почта.example": "email",
    "192.0.2.77": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "5500000000000005": "card",
    "000-12-3456": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+49 30 5550 1234": "phone",
    "0123456789abcdef0123456789abcdef": "secret",
}
TEXTS = {
    1: " and ".join(f'"{mention}",' for mention in PII_MENTIONS),
    2: "Mary Quill met Dr. John Quill-Harte. Later Mary wrote to Quill, not to Quills.",
    3: "Анна Петрова, Иван Петров; Νίκος Παπαδάκης",
    4: "WRITE TO JO.DOE42@MAIL.EXAMPLE.ORG!!\nor to al@mail.example.org.",
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2025-03-22 costs 0.1234567890123456 in New York @home, 999.1.1.1",
]


def shape(text: str) -> str:
    return "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    )


def luhn_remainder(number: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(number))
        )
        % 10
    )


@pytest.fixture(scope="module")
def by_id(spark) -> dict:
    docs_df = documents(
        spark, [*TEXTS.items(), (None, TEXTS[1]), *enumerate(NON_PII_TEXTS, 100)]
    )
    return {
        row.doc_id: row for row in replace_personal_data(docs_df, b"a key").collect()
    }


@pytest.fixture(scope="module")
def surrogate(by_id) -> dict[str, str]:
    return dict(
        zip(
            PII_MENTIONS,
            (entry.surrogate for entry in by_id[1].surrogates),
            strict=True,
        )
    )


def test_replaces_mentions_in_place_preserving_type_and_format(by_id, surrogate):
    assert [entry.kind for entry in by_id[1].surrogates] == list(PII_MENTIONS.values())
    assert (
        by_id[1].text
        == by_id[None].text
        == " and ".join(f'"{value}",' for value in surrogate.values())
    )
    assert shape(by_id[1].text) == shape(TEXTS[1])
    assert not any(mention in by_id[1].text for mention in PII_MENTIONS)


def test_surrogates_preserve_ip_validity_luhn_checksum_and_script(surrogate):
    assert [
        ipaddress.ip_address(surrogate[address]).version
        for address in list(PII_MENTIONS)[2:4]
    ] == [4, 6]
    for card in ("4111111111111111", "5500000000000005"):
        assert (surrogate[card][0], luhn_remainder(surrogate[card])) == (
            card[0],
            luhn_remainder(card),
        )
    assert re.fullmatch(r"[а-я]+@[а-я]+\.example", surrogate["иван@почта.example"])
    assert re.fullmatch("[0-9a-f]+", surrogate["0123456789abcdef0123456789abcdef"])


def test_surrogates_are_consistent_across_formats_and_documents(by_id, surrogate):
    assert (
        surrogate["4111 1111 1111 1111"].replace(" ", "")
        == surrogate["4111111111111111"]
    )
    assert surrogate["+1 (202) 555-0143"] == "+1 ({}) {}-{}".format(
        *surrogate["202.555.0143"].split(".")
    )
    uppercase_email, same_domain_email = (
        entry.surrogate for entry in by_id[4].surrogates
    )
    assert uppercase_email == surrogate["Jo.Doe42@mail.example.org"].upper()
    assert (
        same_domain_email.partition("@")[2] == uppercase_email.lower().partition("@")[2]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(by_id):
    female_name, surname, male_name, _, second_surname, *_ = (
        entry.surrogate for entry in by_id[2].surrogates
    )
    first_sentence = (
        f"{female_name} {surname} met Dr. {male_name} {surname}-{second_surname}."
    )
    assert (
        by_id[2].text
        == f"{first_sentence} Later {female_name} wrote to {surname}, not to Quills."
    )
    assert female_name in set(GIVEN_NAMES["Latin", "female"]) - {
        "Mary"
    } and male_name in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    names = re.fullmatch(
        r"(\w+) [А-Я][а-я]+ова, (\w+) [А-Я][а-я]+ов; (\w+) [Α-Ω][α-ω]+ης", by_id[3].text
    ).groups()
    groups = ("Cyrillic", "female"), ("Cyrillic", "male"), ("Greek", "male")
    assert all(name in GIVEN_NAMES[group] for name, group in zip(names, groups))
    assert set(by_id[3].text.split()).isdisjoint(TEXTS[3].split())


def test_secret_in_assignment_is_fully_replaced_regardless_of_length(spark):
    # Synthetic secrets: random bytes formatted as single-line private keys.
    secrets = [
        base64.b64encode(Random(size).randbytes(size)).decode()
        for size in (1200, 30_000)
    ]
    docs_df = documents(spark, enumerate(f"key={secret} stays" for secret in secrets))
    for row, secret in zip(
        replace_personal_data(docs_df, b"a key").orderBy("doc_id").collect(),
        secrets,
        strict=True,
    ):
        ((kind, surrogate),) = row.surrogates
        assert (kind, len(surrogate), row.text) == (
            "secret",
            len(secret),
            f"key={surrogate} stays",
        )
        assert not any(
            secret[start : start + 20] in row.text
            for start in range(0, len(secret), 20)
        )


def test_texts_without_pii_are_unchanged(by_id):
    for doc_id, text in enumerate(NON_PII_TEXTS, 100):
        assert (
            by_id[doc_id].text,
            by_id[doc_id].n_replaced,
            by_id[doc_id].surrogates,
        ) == (text, 0, [])


def test_surrogates_in_dense_value_space_do_not_collide_with_each_other_or_originals(
    spark, as_if_huge
):
    entities = [
        f"{a}.{b}.{c}.{d}"
        for a in "1234"
        for b in "123456789"
        for c in "123456789"
        for d in "1234"
    ]
    entities += [f"{vowel}@example.org" for vowel in "aeiouyéö"]
    rows = enumerate(f"{entity} {entities[0]}" for entity in entities)
    surrogate_pairs = [
        row.text.split()
        for row in replace_personal_data(documents(spark, rows), b"a key").collect()
    ]
    per_doc_surrogates, shared_surrogates = map(set, zip(*surrogate_pairs))
    assert (len(per_doc_surrogates - set(entities)), len(shared_surrogates)) == (
        len(entities),
        1,
    )


def test_surrogates_depend_on_key_but_not_other_documents(spark, by_id):
    docs_df = documents(spark, [(1, TEXTS[1])])
    same_key_surrogates, other_key_surrogates = (
        replace_personal_data(docs_df, key).first().surrogates
        for key in (b"a key", b"another")
    )
    assert same_key_surrogates == by_id[1].surrogates
    assert set(same_key_surrogates).isdisjoint(other_key_surrogates)


@pytest.mark.parametrize("key", [b"short", b"long" * 20])
def test_hmac_sha256_matches_standard_library(spark, key):
    digests = evaluate_expression(
        spark, lambda text: hmac_sha256(key, text), "string", ["é"]
    )
    assert digests == [hmac.digest(key, "é".encode(), "sha256").hex()]


def test_replaces_all_pii_in_corpus_without_python_udfs(spark, medium_dir):
    result_df = pseudonymised_documents(spark, medium_dir)
    assert "Python" not in get_physical_plan(result_df)
    pseudonymised_texts = dict(collect_sorted(result_df, "doc_id", "text"))
    for row in stored_rows(medium_dir, "documents"):
        pii_mentions = re.findall(
            r"\d+@[\w.]+|(?:\d+\.){3}\d+|\d{3}\) \d{3}-\d{4}|\d{16}|[0-9a-fA-F]{40}",
            row["text"],
        )
        assert not any(
            mention in pseudonymised_texts[row["doc_id"]] for mention in pii_mentions
        )
        assert (pseudonymised_texts[row["doc_id"]] == row["text"]) == (not pii_mentions)
