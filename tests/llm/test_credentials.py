"""Tests that high-confidence credentials are always detected, and weak matches only near a complementary part.

All keys, passwords and hosts here are synthetic test data.
"""

import hashlib
import random
import re

from pitchwork.llm import jobs
from pitchwork.llm.credentials import (
    CREDENTIAL_RULES,
    SECRET,
    redact_credentials,
    scan_credentials,
)
from tests.llm.support import documents, capture_physical_plans
from tests.support import assert_same_rows, read_raw_rows, records

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
RANDOM = "MadeUp4Tests" * 3
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""


def find_reference_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def find_all_spans(text, max_distance):
    candidates = [
        (rule, *match.span())
        for rule in CREDENTIAL_RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.plausible, match[0])
    ]

    def has_nearby_complement(rule, start, end):
        return any(
            (rule.role == SECRET) != (other_rule.role == SECRET)
            and max(other_start - end, start - other_end) <= max_distance
            and not re.search(
                r"\n[ \t\r]*[\n\[]",
                text[min(start, other_start) : max(start, other_start)],
            )
            for other_rule, other_start, other_end in candidates
        )

    weak_spans = {
        (rule.name, start, end)
        for rule, start, end in candidates
        if has_nearby_complement(rule, start, end)
    }
    return weak_spans | set(find_reference_spans(text))


def to_span_tuples(parts):
    return [(part["kind"], part["start"], part["end"]) for part in parts]


def test_weak_matches_require_nearby_complement_in_same_scope(spark):
    cases = {
        RANDOM: [],
        "user=alice host=db.example": [],
        f"pwd=hunter2 {RANDOM}": [],
        f"{ACCESS} {RANDOM}": ["access", "random"],
        f"{ACCESS} {RANDOM.lower()}": ["access"],
        f"{ACCESS}{' ' * 200}{RANDOM}": ["access", "random"],
        f"{ACCESS}{' ' * 201}{RANDOM}": ["access"],
        "db_user: alice\npwd: hunter2\nhost: db.example": ["login", "phrase", "host"],
        "user: alice\n \npwd: hunter2": [],
        "[one]\nuser = alice\n[two]\npwd = hunter2": [],
        "token=abc": [],
        "token=abc at https://api.example/v1": ["assign", "url"],
        "see postgres://bob:hunter2@db.example:5432/main": ["url", "userinfo"],
        f"see https://docs.example/d/{RANDOM}": [],
    }
    scanned_rows = records(scan_credentials(documents(spark, list(enumerate(cases)))))
    assert {
        row.text: [part["kind"] for part in row.credentials] for row in scanned_rows
    } == cases


def test_scan_and_redaction_match_brute_force_on_random_texts(spark):
    rng = random.Random(6)
    fragments = [
        *(
            ACCESS,
            ACCESS[:-1],
            HEX,
            HEX[:23],
            RANDOM,
            "ToKen",
            "api_key",
            "ſecret",
            "user",
            "pwd",
        ),
        *(
            "host",
            "ssh://",
            "a:b@",
            "=",
            "=",
            ": ",
            '"',
            "'",
            " ",
            " ",
            "\n",
            "\n",
            "[",
        ),
        *("abc", "🙂é"),
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 80)))) for n in range(1_500)
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_credentials(docs_df, replacement="█", reach=20)
    redacted_by_id = dict(redacted_df.select("doc_id", "text").collect())
    for row in records(scan_credentials(docs_df, reach=20)):
        spans = to_span_tuples(row.credentials)
        assert to_span_tuples(
            p for p in row.credentials if p["certain"]
        ) == find_reference_spans(row.text)
        assert sorted(spans) == sorted(find_all_spans(row.text, 20))
        masked_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        masked_text = "".join(
            "█" if n in masked_offsets else char for n, char in enumerate(row.text)
        )
        assert redacted_by_id[row.doc_id] == re.sub("█+", "█", masked_text)


def test_redacts_edge_case_rows_without_python_udfs(spark):
    raw_text = f"\ufeffé {HEX}\ufeff!"
    redacted_text = "\ufeffé [REDACTED]\ufeff!"
    rows = [
        (1, raw_text),
        (1, raw_text),
        (1, "other"),
        (None, raw_text),
        (None, None),
        (2, ""),
    ]
    docs_df = documents(spark, [*rows, (3, f"ü user=bob {HEX} " * 30_000)])
    results = []
    plans = capture_physical_plans(
        lambda: results.append(redact_credentials(docs_df).toArrow()), spark
    )
    assert "Join" in plans and not re.search(
        "EvalPython|InArrow|InPandas|NestedLoop", plans
    )
    assert results[0].column_names == docs_df.columns
    assert_same_rows(
        results[0].select(["doc_id", "text"]),
        [
            *(
                (doc_id, redacted_text if text == raw_text else text)
                for doc_id, text in rows
            ),
            (3, "ü [REDACTED] [REDACTED] " * 30_000),
        ],
    )


def test_empty_table(spark):
    assert scan_credentials(documents(spark, [])).count() == 0


def test_job_reports_high_confidence_spans(spark, corpus_dir):
    expected = []
    for row in read_raw_rows(corpus_dir, "documents"):
        spans = find_reference_spans(row.text)
        counts = [
            [kind for kind, *_ in spans].count(name)
            for name in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(jobs.credential_spans(spark, corpus_dir).drop("spans"), expected)
