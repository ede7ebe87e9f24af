"""Test that pseudonymization is format-preserving, consistent and reversible. All PII and keys are synthetic."""

import datetime
import ipaddress
import random
import re
import unicodedata
from collections import Counter

import pytest

from shelfwise.llm import queries
from shelfwise.llm.pseudonyms import pseudonymize, restore
from shelfwise.llm.settings import PSEUDONYM_KEY_SETTING
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_no_python_udfs,
    make_documents,
    make_edge_case_rows,
    random_text,
)
from tests.support import collect_sorted_rows, spark_settings

KEY = "a key for the tests"
VALUES = {
    "email": ["Ada.Byron+42@mail.example.com", "josé7@example.org"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0055-5555-5559",
        "3782 822463 10005",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "phone": ["+1 (212) 555-0187", "212-555-0187", "+44 20 7946 0958", "+12125550187"],
    "ssn": ["078-05-1120"],
    "ip": [
        "192.0.2.55",
        "203.0.113.255",
        "2001:db8:85a3::8a2e:370:7334",
        "FE80::1FF:FE23:4567:890A",
    ],
    "date": ["1994-12-31", "31.12.1994", "12/31/1994", "2024/02/29"],
}
LOOK_ALIKES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-05-1120 078-00-1120",
    "256.1.1.1 1.2.3.4.5 01.2.3.4",
    "2001:db8:1:2:3 2001:db8::1::2 2001:1:2:3::4:5:6:7 2001:1:2:3:4:5:6:7:8 face::add 2024:12:30:45",
    "2023-02-29 1899-12-31 13/13/2020",
    "ab4111111111111111cd",
    "version 2.0. of 2024, 12:30, @home, 1,000,000",
]


def rewrite_texts(spark, texts, key=KEY, operator=pseudonymize):
    return [
        row.text
        for row in sorted(
            operator(make_documents(spark, enumerate(texts)), key).collect()
        )
    ]


def shape(text):
    for char_range in ("0-9", "A-Z", "a-z", "à-ö"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


def is_luhn_valid(number):
    digits = map(int, re.findall(r"\d", number)[::-1])
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def test_each_pii_type_preserves_format_and_round_trips(spark):
    pii_types, values = zip(
        *(
            (pii_type, value)
            for pii_type, examples in VALUES.items()
            for value in examples
        )
    )
    texts = [f"😀 see {value}, or ({value})." for value in values]
    rows = sorted(pseudonymize(make_documents(spark, enumerate(texts)), KEY).collect())
    pseudonyms = dict(zip(values, rewrite_texts(spark, values)))
    for row, pii_type, value, text in zip(rows, pii_types, values, texts):
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        assert (row.text, row.replaced) == (
            text.replace(value, pseudonyms[value]),
            [pii_type, pii_type],
        )
    assert rewrite_texts(spark, [row.text for row in rows], operator=restore) == texts
    assert not set(rewrite_texts(spark, values, "another key")) & set(
        pseudonyms.values()
    )

    assert all(is_luhn_valid(pseudonyms[card]) for card in VALUES["card"])
    for iban in (pseudonyms[value].replace(" ", "") for value in VALUES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in pseudonyms.items()
    }
    assert digits["4111111111111111"] == digits["4111 1111 1111 1111"]
    assert (
        digits["+1 (212) 555-0187"]
        == digits["+12125550187"]
        == "1" + digits["212-555-0187"]
    )
    assert (
        pseudonyms["1994-12-31"].split("-") == pseudonyms["31.12.1994"].split(".")[::-1]
    )


def test_non_latin_email_pseudonyms_preserve_script_and_case(spark):
    def get_scripts_and_case(text):
        return [(unicodedata.name(char).split()[0], char.isupper()) for char in text]

    names = ["Иван.Петров", "иван.петров", "Κατερινα", "אברהם", "عبدالله", "김민준"]
    texts = [f"{name}@example.org" for name in [*names, "请联系ada.byron"]]
    pseudonymized = rewrite_texts(spark, texts)
    assert list(map(get_scripts_and_case, pseudonymized)) == list(
        map(get_scripts_and_case, texts)
    )
    assert not any(name[:3] in text for name, text in zip(names, pseudonymized))
    assert (
        pseudonymized[0].lower() == pseudonymized[1]
        and pseudonymized[-1].startswith("请联系")
        and "byron" not in pseudonymized[-1]
    )
    assert rewrite_texts(spark, pseudonymized, operator=restore) == texts


def test_equivalent_ipv6_notations_map_to_same_address(spark):
    address = ipaddress.ip_address("2001:db8:a0::7:b00")
    notations = [
        address.compressed,
        address.exploded,
        address.exploded.upper(),
        "2001:db8:a0:0:0:0:7:b00",
    ]
    (pseudonym,) = set(map(ipaddress.ip_address, rewrite_texts(spark, notations)))
    assert pseudonym != address


def test_mapping_is_bijective_within_a_format(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    permuted = " ".join(
        rewrite_texts(spark, [" ".join(addresses[start::8]) for start in range(8)])
    ).split()
    assert sorted(permuted) == addresses


def test_random_dates_and_ssns_stay_valid_and_round_trip(spark):
    rng = random.Random(1)
    day_offsets = [0, 73_048, *rng.sample(range(1, 73_048), 500)]
    dates = [
        str(datetime.date(1900, 1, 1) + datetime.timedelta(offset))
        for offset in day_offsets
    ]
    areas = [area for area in range(1, 900) if area != 666]
    ssns = [
        f"{area:03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}" for area in areas
    ]
    texts = ["\n".join(dates), "\n".join(ssns)]
    new_dates, new_ssns = pseudonymized = rewrite_texts(spark, texts)
    assert {
        datetime.date.fromisoformat(date).year // 100 for date in new_dates.split()
    } == {19, 20}
    assert not re.search("^(000|666|9)|-00-|-0000", new_ssns, re.MULTILINE)
    assert rewrite_texts(spark, pseudonymized, operator=restore) == texts


def test_non_pii_text_is_unchanged(spark):
    rows = make_edge_case_rows(
        *LOOK_ALIKES, "7" * 200_000, "a." * 100_000 + "@", "1 " * 100_000
    )
    result = pseudonymize(make_documents(spark, rows, clashing=True), KEY)
    assert Counter(collect_sorted_rows(result.select("doc_id", "text"))) == Counter(
        rows
    )
    assert {
        row[name]
        for row in result.collect()
        for name in set(CONFLICTING_COLUMNS) - {"replaced"}
    } == {"theirs"}
    assert result.filter("size(replaced) > 0").isEmpty()
    assert pseudonymize(make_documents(spark, []), KEY).collect() == []
    assert_no_python_udfs(result)


def test_detects_pii_at_end_of_long_text(spark):
    body = random_text(200_000, 1)
    pseudonym, pseudonymized_text = rewrite_texts(
        spark, ["192.0.2.55", f"{body} 192.0.2.55"]
    )
    assert pseudonymized_text == f"{body} {pseudonym}"


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents(spark, []), "")


def test_query_uses_session_key_and_replaces_all_emails(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    with spark_settings(spark, {PSEUDONYM_KEY_SETTING: KEY}):
        result = queries.pseudonymized_texts(spark, sample).select("doc_id", "text")
    corpora = (
        " ".join(text for _, text in collect_sorted_rows(df)) for df in (docs, result)
    )
    emails_before, emails_after = (
        set(re.findall(r"\S+@\S+", corpus)) for corpus in corpora
    )
    assert (
        len(emails_before) == len(emails_after) > 0 and not emails_before & emails_after
    )
    assert collect_sorted_rows(
        restore(result, KEY).select("doc_id", "text")
    ) == collect_sorted_rows(docs)
