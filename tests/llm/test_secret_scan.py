"""Tests for secret span detection against Python regular expressions. All credentials here are fake."""

import hashlib
import random

from tallyrank.llm import jobs
from tests.llm import brute_force as slow
from tests.llm.corpora import read_table_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_BASE64_SECRET = "MadeUp/0" * 5
FAKE_HEX_SECRET = "0123456789abcdef" * 2


def test_secret_findings_job_matches_regex_reference(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.01")
    findings_by_doc = {
        row.doc_id: row for row in jobs.secret_findings(spark, data_dir).collect()
    }
    assert any(row.spans for row in findings_by_doc.values())
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        spans = [":".join(map(str, span)) for span in slow.find_strong_secrets(text)]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert findings_by_doc[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(findings_by_doc[doc_id].spans.split(","))
