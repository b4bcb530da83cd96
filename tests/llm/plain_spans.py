"""Pure-Python reference implementation of span digests."""

import hashlib
import re


def reference_digest(text, formats):
    """Return ``(*counts_per_kind, digest)`` and the set of valid spans. ``formats`` maps kind to ``(pattern, validator)``."""
    valid_matches = sorted(
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, (pattern, is_valid)) in enumerate(formats.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    )
    counts = (
        sum(span[1] == kind_index for span in valid_matches)
        for kind_index in range(len(formats))
    )
    spans = [span[2] for span in valid_matches]
    return (*counts, hashlib.sha256(",".join(spans).encode()).hexdigest()), set(spans)


def assert_digests(rows_by_id, texts, formats):
    for doc_id, text in enumerate(texts):
        digest, spans = reference_digest(text, formats)
        assert tuple(rows_by_id[doc_id])[1 : len(digest) + 1] == digest, text
        assert spans <= set(rows_by_id[doc_id].spans.split(","))


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
