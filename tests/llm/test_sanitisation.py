"""Test PII detection against Python regular expressions, and disclosure risk on a hand-written corpus.

All addresses, numbers and names are synthetic.
"""

import hashlib
import math
import random
import re
from collections import defaultdict

from tabinsight.llm import queries, sanitisation
from tabinsight.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.support import (
    assert_runs_no_python,
    documents,
    prose,
    with_edge_case_rows,
)
from tests.support.tables import read_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111-1111 1111"
FRAGMENTS = [
    *"@.-+_ (\né\U0001f600",
    "a@b.c",
    "1.2.3.4",
    "256",
    "0007",
    "+1 (555) 010-99",
    CARD,
    f" {CARD} ",
]


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    passes_luhn = (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and passes_luhn,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def identifiers(text):
    if not re.search("[@0-9]", text or ""):
        return []
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_detects_identifiers_in_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    rows = with_edge_case_rows("".join(rng.choices(FRAGMENTS, k=8)) for _ in range(400))
    result = sanitise(documents(spark, rows))
    assert_runs_no_python(result)
    actual = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind in REFERENCE_PATTERNS])
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, identifiers(text)) for doc_id, text in rows), key=repr
    )


def test_handles_long_repetitive_texts_and_many_identifiers(spark):
    texts = [
        "1 " * 100_000,
        "7" * 200_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 50_000 + "c",
        "é 10.0.0.1 " * 5_000,
    ]
    actual = dict(
        sanitise(documents(spark, enumerate(texts))).select("doc_id", "text").collect()
    )
    assert [actual[i] for i in range(5)] == [*texts[:3], "[EMAIL]", "é [IP] " * 5_000]


def test_quasi_identifiers_are_generalised_or_redacted_across_corpus(
    spark, either_join
):
    cases = {
        "the Millbrook beekeeper Qzar: ann@example.org": "the Mil* beekeeper [REMOVED]: [EMAIL]",
        "ANN@example.org, the beekeeper of millbrook, or qzar": "[EMAIL], the beekeeper of mil*, or [REMOVED]",
        "\U0001f41d Honey from Millbrook": "\U0001f41d Honey from Mil*",
        "only once: bob@example.org in Oakdale": "only once: [EMAIL] in Oakdale",
        "Dr. Vane treats gout": "[NAME] treats [REMOVED]",
        "gout, says dr. vane": "[REMOVED], says [NAME]",
        "+1 234.5.6.78 9": "[PHONE]",
    }
    clean_texts = [
        f"the beekeeper treats millions {prose(seed, 5)}" for seed in range(60)
    ]
    texts = [*cases, *clean_texts, *["only once: bob@example.org in Oakdale"] * 30]
    df = documents(spark, enumerate(texts))
    actual = dict(
        sanitise(
            df, SanitisationPolicy(names=["Dr. Vane"], strictness=1.2, min_texts=2)
        )
        .drop("spans")
        .collect()
    )
    assert [actual[i] for i in range(len(texts))] == [
        cases.get(text, text) for text in texts
    ]

    low_strictness = dict(
        sanitise(df, SanitisationPolicy(strictness=1))
        .select("doc_id", "text")
        .collect()
    )
    assert (
        low_strictness[0] == "the Millbrook beekeeper [REMOVED]: [EMAIL]"
        and "Oakdale" not in low_strictness[3]
    )
    assert [
        low_strictness[len(cases) + i] for i in range(len(clean_texts))
    ] == clean_texts


def test_redacts_terms_regardless_of_distance_from_identifier(spark, either_join):
    filler = "and then some more " * 20
    cases = {
        f"Dear Qzar, {filler} ann@example.org": f"Dear [REMOVED], {filler} [EMAIL]",
        f"{filler} Wyxel wyxel@example.org": f"{filler} [REMOVED] [EMAIL]",
        f"Wyxel {filler} wyxel@example.org": f"[REMOVED] {filler} [EMAIL]",
        f"{filler} wyxel@example.org": f"{filler} [EMAIL]",
    }
    texts = [*cases, *[f"Dear {filler} {i}" for i in range(20)]]
    actual = dict(sanitise(documents(spark, enumerate(texts))).drop("spans").collect())
    assert [actual[i] for i in range(len(texts))] == [
        cases.get(text, text) for text in texts
    ]


def test_disclosure_risk_matches_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(sanitisation, "ENTITIES_PER_LOT", 4)
    rng = random.Random(5)
    addresses = [f"user{i}@example.org" for i in range(30)]
    words = ["".join(rng.choices("abcdefg", k=rng.randint(3, 7))) for _ in range(300)]
    texts = [
        rng.choices(words, range(300), k=8) + rng.sample(addresses, rng.randint(0, 2))
        for _ in range(150)
    ]
    texts.append(addresses + words[:20])

    def generalise(word):
        return word[: min(len(word) // 2, 3)] + "*"

    postings = defaultdict(set)
    for i, text in enumerate(texts):
        for term in [*text, *[generalise(word) for word in text if word in words]]:
            postings[term].add(i)

    def is_identifying(term):
        counts = [
            (len(postings[address] & postings[term]), len(postings[address]))
            for address in addresses
        ]
        n, n_term = len(texts), len(postings[term])
        return any(
            n_joint
            and math.log(n_joint * n / (n_entity * n_term))
            >= math.log(n / n_entity) / 1.2
            for n_joint, n_entity in counts
        )

    def redact(word):
        if word in addresses:
            return "[EMAIL]"
        return (
            word
            if not is_identifying(word)
            else "[REMOVED]" if is_identifying(generalise(word)) else generalise(word)
        )

    expected = [" ".join(map(redact, text)) for text in texts]
    actual = sanitise(
        documents(spark, enumerate(map(" ".join, texts))),
        SanitisationPolicy(strictness=1.2),
    )
    assert dict(actual.drop("spans").collect()) == dict(enumerate(expected))
    assert all(
        any(marker in text for text in expected) for marker in ("*", "[REMOVED]")
    )


def test_stored_documents_match_reference(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for document in read_rows(medium_dir, "documents"):
        row, spans = rows_by_id.pop(document["doc_id"]), identifiers(document["text"])
        serialised = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert list(row[1:5]) == [
            sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
        assert not identifiers(row.sanitised_text) and (
            row.spans or row.sanitised_text == document["text"]
        )
    assert not rows_by_id
