import re

import pytest

from spendscope.llm import licenses, queries
from spendscope.llm.license_templates import TEMPLATES
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    preserves_clashing_columns,
    generate_words,
    get_ngrams,
    with_clashing_columns,
)
from tests.support import make_df, run_sql


def test_lsh_bands_meet_target_recall_for_least_similar_window():
    for run_length in range(1, licenses.STRIDE + 1):
        band_size = licenses.rows_per_band(run_length / licenses.WINDOW, 0.999)
        probabilities = [
            licenses.collision_probability(run_length / licenses.WINDOW, size)
            for size in (band_size, band_size + 1)
        ]
        assert probabilities[0] >= 0.999 > probabilities[1]
    with pytest.raises(ValueError, match="cannot promise"):
        licenses.rows_per_band(0.01, 0.999)


def test_each_notice_matches_only_its_license_at_any_offset(spark):
    notices = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    texts = [
        " ".join([*generate_words(n, n), text.upper(), *generate_words(n, n % 3)])
        for n, (_, text) in enumerate(notices)
    ]
    results = collect_sorted_by_id(
        licenses.scan_licenses(make_documents_df(spark, texts))
    )
    assert [row["licenses"] for row in results] == [[name] for name, _ in notices]
    assert [row["matches"][0]["first_word"] for row in results] == list(
        range(len(notices))
    )


def test_common_phrasings_match_only_expected_licenses(spark):
    # These notices are synthetic.
    notices = {
        "This project uses the Apache License 2.0.": ["Apache-2.0"],
        "Covered by the GNU General Public License v3.0": ["GPL-3.0"],
        "See the GNU Lesser General Public License v2.1 for details": ["LGPL-2.1"],
        "The server has the GNU Affero General Public License v3.0": ["AGPL-3.0"],
        "the GNU General Public License as published by the Free Software Foundation; version 2.": [
            "GPL-2.0"
        ],
        "Dual GPLv2 / MPL 2.0 code": ["GPL-2.0", "MPL-2.0"],
        "The library is under the Lesser GPL v3.": ["LGPL-3.0"],
        "The library is under the Lesser GPL v3, the tools under GPL v3.": [
            "GPL-3.0",
            "LGPL-3.0",
        ],
        "The MIT Licence (MIT)": ["MIT"],
        'BSD 3-Clause "New" or "Revised" License': ["BSD-3-Clause"],
        "Creative Commons Attribution Non-Commercial Share-Alike 4.0 International": [
            "CC-BY-NC-SA-4.0"
        ],
        "We ran Apache 2.0 at MIT, without a driving licence.": [],
        "Apache License 1.1, GNU General Public License v1.0 and CC BY 3.0": [],
    }
    results = collect_sorted_by_id(
        licenses.scan_licenses(make_documents_df(spark, notices))
    )
    assert {row["text"]: row["licenses"] for row in results} == notices


def test_bsd_matching_ignores_clause_numbers_and_copyright_holder(spark):
    conditions = """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution."""
    endorsement_clause = "be used to endorse or promote products derived from this software without specific prior written permission."
    # These copyright holders are fictional.
    holders = [
        "Neither the name of Example Co nor the names of its contributors may",
        "The name of A. Coder may not",
    ]
    texts = [
        conditions,
        *[f"{conditions} 3. {holder} {endorsement_clause}" for holder in holders],
    ]
    results = collect_sorted_by_id(
        licenses.scan_licenses(make_documents_df(spark, texts))
    )
    actual = [
        [(match["license"], match["containment"]) for match in row["matches"]]
        for row in results
    ]
    assert actual == [
        [("BSD-2-Clause", 1)],
        [("BSD-3-Clause", 1)],
        [("BSD-3-Clause", 1)],
    ]


def test_scan_matches_brute_force_containment(spark):
    templates = {
        f"L{seed}": [" ".join(generate_words(seed, 20 * seed))] for seed in range(1, 7)
    }
    texts = []
    for (template,) in templates.values():
        for step in (9, 17, 26, 41, 200):
            edited_words = [
                "changed" if position % step == step - 1 else word
                for position, word in enumerate(template.split())
            ]
            texts.append(" ".join([*generate_words(100 + step, step), *edited_words]))

    def compute_containment(template, text):
        template_shingles = set(get_ngrams(template.split(), 5))
        return len(template_shingles & set(get_ngrams(text.split(), 5))) / len(
            template_shingles
        )

    results = collect_sorted_by_id(
        licenses.scan_licenses(make_documents_df(spark, texts), templates)
    )
    scores = [
        [
            (name, compute_containment(template, text))
            for name, (template,) in templates.items()
        ]
        for text in texts
    ]
    expected = [[pair for pair in pairs if pair[1] >= 0.8] for pairs in scores]
    assert [
        [(match["license"], match["containment"]) for match in row["matches"]]
        for row in results
    ] == expected
    assert [] in expected and any(
        0.8 <= score < 1 for pairs in expected for _, score in pairs
    )


def test_scan_handles_edge_cases_without_python_udfs(spark, capsys):
    multi_license_text = (
        "word " * 50_000 + "Under the MIT license. All rights reserved."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        (99, multi_license_text),
        (99, multi_license_text),
    ]
    result_df = licenses.scan_licenses(
        with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    )
    results = collect_sorted_by_id(result_df)
    assert [row["licenses"] for row in results] == [[]] * (len(EDGE_CASE_TEXTS) + 1) + [
        ["All-Rights-Reserved", "MIT"]
    ] * 2
    assert preserves_clashing_columns(results)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_detects_licenses_only_in_documents_with_notices(spark, corpus):
    has_notice_sql = "SELECT coalesce(regexp_matches(text, 'Licen|rights reserved'), false) FROM documents ORDER BY doc_id"
    actual = [
        row["n_licenses"] > 0
        for row in collect_sorted_by_id(queries.declared_licenses(spark, corpus))
    ]
    assert actual == run_sql(corpus, has_notice_sql)[0].to_pylist()
