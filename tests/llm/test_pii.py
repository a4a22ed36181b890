"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import data_dir, sorted_rows
from tickwarden.llm.pii import estimate_reliabilities, fit_pii_model
from tickwarden.llm.pii_candidates import find_candidates
from tickwarden.llm.pii_labelers import ABSTAIN, FOR, LABELERS
from tickwarden.llm.queries import personal_data_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "😀 write to ann@mail.example, or +1 (555) 010-9999.": "😀 write to <EMAIL>, or <PHONE>.",
    "paid by 4111 1111 1111 1111 from 192.0.2.17": "paid by <CARD> from <IP>",
    "root@192.0.2.17 logged in": "<EMAIL> logged in",
    "Dear Mary Miller, call (555) 010-4321 today": "Dear <NAME>, call <PERSONAL_NUMBER> today",
    "mail bob [at] mail [dot] org": "mail <MASKED_EMAIL>",
    "ssn 000-12-3456, iban GB82 WEST 1234 5698 7654 32.": "ssn <PERSONAL_NUMBER>, iban <IBAN>.",
    "client 2001:db8::8a2e:370:7334 lives at 12 Elm Street": "client <IPV6> lives at <ADDRESS>",
    'set password="s3cr3t-made-up" now': 'set password="<SECRET>" now',
}
CLEAN_TEXTS = [
    "order 4111111111111112 of 2026-03-01 weighs 1234.5678 at 12:30:45",
    "version 300.1.2.3 of commit 0123456789abcdef0123456789abcdef01234567",
    "the New York office, see https://site.example/a?page=second, password: required",
    generate_text(1, 500),
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(digits[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def test_base_spans_match_reference_patterns():
    rng = random.Random(1)
    fragments = [*"a_@.-+ (é", "@b.c", "1.", "025.", "256", "4111", "1111 ", "+49", "0"]
    texts = [
        "a@b.c_d@e.f",
        *(
            "".join(rng.choices(fragments, [1] * 10 + [3] * 7, k=40))
            for _ in range(4000)
        ),
    ]
    spans_by_row = {row: spans for row, _, spans in find_candidates(pa.array(texts))}
    assert {span.kind for spans in spans_by_row.values() for span in spans} >= set(
        REFERENCE_PATTERNS
    )
    for row, text in enumerate(texts):
        assert sorted(
            span[:3] for span in spans_by_row.get(row, []) if span.is_base
        ) == sorted(reference_spans(text))


def test_sample_document_spans_match_reference(spark):
    result = collect_by_id(personal_data_spans(spark, data_dir("sf0.01")))
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pylist()
    assert len(result) == len(docs)
    for doc in docs:
        row, spans = result[doc["doc_id"]], reference_spans(doc["text"])
        expected = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
        has_credential = bool(re.search("password=|token = |AKIA", doc["text"]))
        assert (row["spans"] != ",".join(expected)) == has_credential


def test_redacts_pii_without_false_positives(spark):
    texts = [*REDACTIONS, *CLEAN_TEXTS, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    expected = [
        (doc_id, REDACTIONS.get(text, text)) for doc_id, text in enumerate(texts)
    ]
    assert sorted_rows(fit_pii_model(docs).redact(docs)) == expected


def test_classifier_generalizes_from_custom_gazetteer_to_unseen_names(spark):
    def label_by_staff_list(span) -> int:
        return FOR if span.value.startswith("Zorvan") else ABSTAIN

    names = sorted(
        {
            word.strip(".,").capitalize()
            for word in generate_text(2, 80, "bb").split()
            if len(word) > 3
        }
    )
    texts = [f"approved by Zorvan {name}" for name in names] + [
        f"sails to Port {name} daily" for name in names
    ]
    model = fit_pii_model(documents(spark, texts), [*LABELERS, label_by_staff_list])
    unseen_docs = documents(
        spark, ["approved by Quelly Drammet", "sails to Quelly Drammet daily"]
    )
    assert sorted_rows(model.redact(unseen_docs)) == [
        (0, "approved by <NAME>"),
        (1, "sails to Quelly Drammet daily"),
    ]


def test_long_repetitive_texts_are_fully_scanned_in_linear_time(spark):
    prefixes = [
        *(pair * 200_000 for pair in ("aa", "77", "1 ", "a=")),
        "0" * 9000 + "9999.1.1.1",
        "+1" + "(" * 400_000,
    ]
    docs = documents(spark, [f"{prefix}; x@y.zz [at] 1" for prefix in prefixes])
    result = collect_by_id(fit_pii_model(docs).find(docs))
    for doc_id, prefix in enumerate(prefixes):
        assert [(span["kind"], span["start"]) for span in result[doc_id]["spans"]] == [
            ("email", len(prefix) + 2)
        ]


def test_model_fit_on_empty_table_finds_base_spans_in_duplicate_rows(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["Dear Mary Miller: a@b.cc"])
    model = fit_pii_model(empty_df)
    assert model.find(empty_df).isEmpty()
    assert (
        sorted_rows(model.redact(docs.union(docs)))
        == [(0, "Dear Mary Miller: <EMAIL>")] * 2
    )


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    reliability = np.array([0.95, 0.9, 0.75, 0.6, 0.85])
    true_labels = np.where(rng.random((50_000, 1)) < 0.2, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < reliability, true_labels, -true_labels)
    votes *= rng.random((50_000, 5)) < 0.7
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(reliability, abs=0.01)
