"""Pseudonymisation tests. All PII and keys in this module are synthetic."""

import re
from datetime import date
from ipaddress import IPv4Address

import pytest

from chronomart.llm import queries
from chronomart.llm.pseudonyms import (
    FeistelCipher,
    iban_residue,
    luhn_residue,
    pseudonymise,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    read_stored_rows,
)

PII_SAMPLES = {
    "email": "Zoé.o7@mail.example.com",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "ip": "192.0.2.17",
    "date": "2024-02-29",
    "ssn": "123-45-6789",
    "phone": "+1 (202) 555-0143",
    "card": "4111 1111 1111 1111",
    "number": "4111111111111112",
}


def pseudonymise_texts(spark, texts, key="one key"):
    return (
        pseudonymise(create_corpus(spark, enumerate(texts)), key)
        .orderBy("doc_id")
        .collect()
    )


def shape(text):
    return [c.isupper() if c.isalpha() else "9" if c.isdigit() else c for c in text]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(b"key").permute(plaintext, size, "test")
        for plaintext in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    inverse = FeistelCipher(b"key", inverse=True)
    assert [
        inverse.permute(ciphertext, size, "test") for ciphertext in ciphertexts
    ] == list(range(size))


def test_pseudonyms_differ_but_preserve_format_and_validity(spark):
    rows = dict(
        zip(
            PII_SAMPLES,
            pseudonymise_texts(
                spark, [f"é {value}." for value in PII_SAMPLES.values()]
            ),
        )
    )
    pseudonyms = {kind: row.text[2:-1] for kind, row in rows.items()}
    for kind, value in PII_SAMPLES.items():
        assert [tuple(span) for span in rows[kind].spans] == [(kind, 2, 2 + len(value))]
        assert pseudonyms[kind] != value and shape(pseudonyms[kind]) == shape(value)
    assert (
        luhn_residue(pseudonyms["card"].replace(" ", ""))
        == 0
        != luhn_residue(pseudonyms["number"])
    )
    assert iban_residue(pseudonyms["iban"].replace(" ", "")) == 1
    assert date.fromisoformat(pseudonyms["date"]) and IPv4Address(pseudonyms["ip"])


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 202 555 0143",
        "(202) 555-0143",
    ]
    texts += [
        "1999-12-31T10:00",
        "31.12.1999",
        "12/31/1999",
        "AB@example.com",
        "ab@Example.com",
    ]
    pseudonyms = [
        re.sub(r"\W", "", row.text) for row in pseudonymise_texts(spark, texts)
    ]
    assert (
        pseudonyms[0] == pseudonyms[1]
        and pseudonyms[2] == "1" + pseudonyms[3]
        and pseudonyms[7].lower() == pseudonyms[8].lower()
    )
    year = pseudonyms[4][:4]
    month = pseudonyms[4][4:6]
    day = pseudonyms[4][6:8]
    assert pseudonyms[5:7] == [day + month + year, month + day + year]
    assert pseudonymise_texts(spark, texts, "another key")[0].text != pseudonyms[0]


def test_unicode_names_are_pseudonymised_and_restored(spark):
    names = [
        "Иван.Петров",
        "иван.петров",
        "Σοφίας",
        "żółć",
        "山田太郎",
        "محمد٣",
        "김철수",
        "straße",
    ]
    texts = [f"{name}@example.com" for name in names]
    pseudonyms = [row.text for row in pseudonymise_texts(spark, texts)]
    assert [shape(text) for text in pseudonyms] == [shape(text) for text in texts]
    assert not any(name in text for name, text in zip(names, pseudonyms))
    assert pseudonyms[0].lower() == pseudonyms[1]
    restored_df = pseudonymise(
        create_corpus(spark, enumerate(pseudonyms)), "one key", restore=True
    )
    assert to_multiset(restored_df.drop("spans")) == to_multiset(enumerate(texts))


def test_adjacent_pii_values_are_detected_separately(spark):
    pairs = [(left, right) for left in PII_SAMPLES for right in PII_SAMPLES]
    rows = pseudonymise_texts(
        spark, [f"{PII_SAMPLES[left]} {PII_SAMPLES[right]}" for left, right in pairs]
    )
    assert [tuple(span.kind for span in row.spans) for row in rows] == pairs


def test_invalid_values_and_non_pii_numbers_are_unchanged(spark):
    text = "2023-02-29 300.1.1.1 1.2.3.4.5 666-12-3456 GB00WEST12345698765432 v2.0 in 1984, 12345"
    assert [(row.text, row.spans) for row in pseudonymise_texts(spark, [text])] == [
        (text, [])
    ]


def test_restore_with_same_key_recovers_original_text(spark, medium_tables):
    long_text = "x" * 200_000 + "@example.com; " + "; ".join(PII_SAMPLES.values())
    rows = [*read_stored_rows(spark, medium_tables), *EDGE_CASE_ROWS, (-1, long_text)]
    pseudonymised_df = pseudonymise(create_corpus(spark, rows), "one key")
    assert to_multiset(
        pseudonymise(pseudonymised_df, "one key", restore=True).drop("spans")
    ) == to_multiset(rows)


def test_handles_empty_input(spark):
    assert pseudonymise(create_corpus(spark, []), "one key").count() == 0


def test_job_replaces_all_pii_and_preserves_other_text(spark, medium_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    with pytest.warns(UserWarning, match="public key"):
        rows = queries.pseudonymised_texts(spark, medium_tables).collect()
    original_texts = dict(read_stored_rows(spark, medium_tables))
    for row in rows:
        pii_values = pii_pattern.findall(original_texts[row.doc_id])
        assert row.n_replaced >= len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert (row.text == original_texts[row.doc_id]) == (row.n_replaced == 0)
    assert 0 < sum(row.n_replaced > 0 for row in rows) < len(rows) / 4
