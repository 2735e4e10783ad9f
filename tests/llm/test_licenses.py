import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import licenses, patience, queries
from cartlake.llm.license_templates import TEMPLATES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License": "MIT",
}


def scan(*texts: str) -> list[list[dict]]:
    return licenses.LicenseScanner().scan(pa.array(texts)).to_pylist()


def render_license_text(template) -> str:
    return re.sub("[{}]", "", template.text)


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value
        for _, value in patience.longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(seq)
        for size in range(9)
        for seq in combinations(values, size)
        if list(seq) == sorted(seq)
    ]
    assert actual in increasing and len(actual) == max(map(len, increasing))


@settings(deadline=None, database=None)
@given(st.text("abcdefgh", max_size=20), st.text("abcdefgh", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience.align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_aligns_repeated_words_between_anchors():
    assert patience.align("-t-A-t-B-t-", "tAtBt") == [
        (1, 0),
        (3, 1),
        (5, 2),
        (7, 3),
        (9, 4),
    ]


def test_detects_every_template_in_line_wrapped_comments():
    comments = [
        textwrap.indent(textwrap.fill(render_license_text(template).upper(), 40), " * ")
        for template in TEMPLATES
    ]
    results = scan(
        *(
            f"{generate_text(1, 200)}\n{comment}\n{generate_text(2, 200)}"
            for comment in comments
        )
    )
    assert [
        [(m["license"], m["coverage"]) for m in matches] for matches in results
    ] == [[(template.license, 1.0)] for template in TEMPLATES]


def test_edits_reduce_coverage_and_fragments_do_not_match():
    license_text = render_license_text(TEMPLATES[0])
    edited = (
        license_text.replace("any person", "each and every reader")
        .replace("sublicense, ", "")
        .replace('"', "”")
    )
    reordered = "free of charge " + " ".join(sorted(license_text.split()))
    (match,), fragment_matches, reordered_matches = scan(
        edited, license_text[: len(license_text) // 2], reordered
    )
    assert match["license"] == "MIT" and 0.9 < match["coverage"] < 1
    assert fragment_matches == reordered_matches == []
    assert not any(
        scan(
            "Licensed under the Apache License, Version 1.1, 2 or 0",
            "mit der License",
            "all my rights",
        )
    )


def test_reports_code_point_offsets_for_each_repeated_notice():
    text = "İé😀 " + "Released under the MIT License. " * 3 + "«All rights reserved»"
    matched_texts = [text[match["start"] : match["end"]] for match in scan(text)[0]]
    assert matched_texts == ["Released under the MIT License"] * 3 + [
        "All rights reserved"
    ]


def test_corpus_findings_match_regex_search(spark, data_dir, corpus):
    patterns = {
        spdx: r"[\W_]+".join(re.findall(r"\w+", notice))
        for notice, spdx in NOTICES.items()
    }
    findings = {
        row.doc_id: row for row in queries.license_findings(spark, data_dir).collect()
    }
    assert len(findings) == len(corpus) and any(
        row.terms == "copyleft" for row in findings.values()
    )
    for doc_id, text in corpus:
        expected_ids = ",".join(
            spdx
            for spdx, pattern in patterns.items()
            if re.search(pattern, text, re.IGNORECASE)
        )
        assert (
            findings[doc_id].license_ids == expected_ids
            or not expected_ids
            and findings[doc_id].coverage < 1
        )


def test_handles_edge_cases_and_empty_input(spark):
    notice = f"{generate_text(1, 50_000)} Released under the MIT License. All rights reserved."
    scanned_df = licenses.scan_licenses(
        make_edge_case_documents(spark, [(None, notice)])
    )
    actual = collect_row_counts(
        scanned_df.select("doc_id", licenses.get_strictest_terms(scanned_df.licenses))
    )
    assert actual == Counter(
        [(None, "restricted"), *((doc_id, None) for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
