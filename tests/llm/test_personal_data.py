"""Tests for PII detection (against a regex reference) and redaction. All identifiers are synthetic."""

import hashlib
import random
import re

from quayside.llm.personal_data import find_personal_data, redact_personal_data
from quayside.llm.queries import personal_data_spans
from tests.llm.support import (
    write_data_dir,
    documents,
    physical_plan,
    read_rows,
    collect_rows,
)
from tests.support import values


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(weighted_digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a.@_-+ ()\n🙂é09",
    *(
        "a@b.c",
        "1.2.3.4",
        "255.0256.1.1",
        "000255.",
        "4111111111111111",
        "+1 (555) 555-0100",
    ),
    *("version ", "4111-1111-1111-1111", "25"),
]
REDACTION_CASES = {
    None: None,
    "": "",
    "Nothing but version 2.0 here.": "Nothing but version 2.0 here.",
    "🙂 ann@example.com, 192.0.2.7.": "🙂 [EMAIL], [IP].",
    "4111111111111111@example.com": "[EMAIL]",
    "+1 192.168.100.7": "[PHONE]",
    "4111 1111 1111 1112": "4111 1111 1111 1112",
    "4111 1111 1111 1111 12/29": "[EMBEDDED_CARD] 12/29",
    "GB82 WEST 1234 5698 7654 32 OK": "[IBAN] OK",
    "BE68 5390 0754 7034 THEN": "[IBAN] THEN",
    "DE89370400440532013000, DE88370400440532013000": "[IBAN], DE88370400440532013000",
    "Call (555) 555-0100": "Call [LOCAL_PHONE]",
    "Part 555-555-0100": "Part 555-555-0100",
    "SSN 219-09-9999, not 666-09-9999": "SSN [SSN], not 666-09-9999",
    "Invoice 219-09-9999": "Invoice 219-09-9999",
    "routing 123456780 or 123456789": "routing [ROUTING_NUMBER] or 123456789",
    f'token = "{"3fa9" * 10}"': 'token = "[SECRET]"',
    f"commit {'3fa9' * 10}": f"commit {'3fa9' * 10}",
}


def assert_matches_reference(spark, data_dir):
    result_df = personal_data_spans(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    rows_by_id = {row["doc_id"]: row for row in collect_rows(result_df)}
    for doc in read_rows(data_dir, "documents"):
        row, base_spans = rows_by_id[doc["doc_id"]], []
        for entity_type, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items():
            matches = [
                match
                for match in re.finditer(pattern, doc["text"] or "")
                if is_valid(match[0])
            ]
            assert row[f"n_{entity_type}"] == len(matches), doc
            base_spans += [
                f"{entity_type}:{match.start()}:{match.end()}" for match in matches
            ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        ), doc
        assert row["spans"].startswith(",".join(base_spans))


def test_matches_reference_on_sample_data(spark, sample_dir):
    assert_matches_reference(spark, sample_dir)


def test_matches_reference_on_fuzzed_near_matches(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([3, 10, 40]))) for _ in range(2000)
    ]
    texts += [None, "", "a@b.c_d@e.f", "".join(rng.choices(FRAGMENTS, k=20_000))]
    assert_matches_reference(
        spark, write_data_dir(tmp_path, documents=documents(texts))
    )


def test_redaction_depends_on_checksums_and_context(spark):
    table = documents(
        list(REDACTION_CASES),
        [None] * len(REDACTION_CASES),
        spans=list(REDACTION_CASES),
    )
    result_df = redact_personal_data(spark.createDataFrame(table))
    assert result_df.columns == table.column_names
    assert dict(values(result_df, "spans", "text")) == REDACTION_CASES


def test_context_words_adjust_confidence_score(spark):
    texts = ["é 192.0.2.7", "Server 192.0.2.7", "version 192.0.2.7"]
    result_df = find_personal_data(spark.createDataFrame(documents(texts, spans=texts)))
    assert [tuple(span.values()) for (span,) in values(result_df, "spans")] == [
        ("ip", 2, 11, 0.75),
        ("ip", 7, 16, 1.0),
        ("ip", 8, 17, 0.5),
    ]


def test_handles_long_runs_and_many_spans(spark, tmp_path):
    size = 200_000
    runs = ["a" * size, "1" * size, "1 " * size, "+1" + "(" * size, "999." * size]
    texts = [*runs, "x@" + "a." * size + "b", "é a@b.c " * (size // 5)]
    data_dir = write_data_dir(tmp_path, documents=documents(texts))
    result_df = redact_personal_data(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    assert values(result_df, "text") == [*runs, "[EMAIL]", "é [EMAIL] " * (size // 5)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert personal_data_spans(
        spark, write_data_dir(tmp_path, documents=documents([]))
    ).isEmpty()
