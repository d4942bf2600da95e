"""Tests licence detection on hand-written notices and against brute-force matching of every template at every offset."""

import random
import re
from itertools import pairwise

import pytest

from buyodds.llm import jobs
from buyodds.llm.licence_templates import (
    DISTINGUISHING_WORDS,
    STOP_WORDS,
    REWRITE_RULES,
    TEMPLATES,
)
from buyodds.llm.licences import scan_licences
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_sentences
from tests.support import get_physical_plan, run_sql, to_sorted_tuples

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
BSD = max(
    (template for licence, template in TEMPLATES if licence == "BSD-3-Clause"), key=len
)
CC_NOTICE_PREFIX = "This work is licensed under a Creative Commons Attribution"
NOTICES = {
    f"{CC_NOTICE_PREFIX}-NonCommercial-NoDerivatives 4.0 International License.": [
        "CC-BY-NC-ND-4.0"
    ],
    f"{CC_NOTICE_PREFIX}-NonCommercial-ShareAlike 4.0 International License.": [
        "CC-BY-NC-SA-4.0"
    ],
    f"{CC_NOTICE_PREFIX}-Non-Commercial-No Derivs 2.5 Generic licence": [
        "CC-BY-NC-ND-2.5"
    ],
    f"{CC_NOTICE_PREFIX} 3.0 Unported License.": ["CC-BY-3.0"],
    "This work is licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
    "Text is available under the Creative Commons Attribution-Share Alike License; more terms apply.": [
        "CC-BY-SA"
    ],
    "The data are released under CC0.": ["CC0-1.0"],
    "Licensed under the GNU General Public License.": ["GPL"],
    "Distributed under the terms of the GNU GPLv3.": ["GPL-3.0"],
    " * This library is distributed\n * under the terms of version 2.1 of the GNU LGPL.": [
        "LGPL-2.1"
    ],
    "It is published under the GNU Affero General Public License v3.0 only": [
        "AGPL-3.0"
    ],
    "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
    "Licensed under the Apache License, Version 9.0": ["Apache"],
    "License: Apache 2.0": ["Apache-2.0"],
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": [
        "BSD"
    ],
    "Made available under the 3-clause BSD license.": ["BSD-3-Clause"],
    "Widget is MIT licensed.": ["MIT"],
    "Dual licensed under the MIT and GPL Version 2 licenses.": ["GPL-2.0", "MIT"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "# SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-2-Clause) AND ISC": [
        "BSD-2-Clause",
        "GPL-2.0",
        "ISC",
    ],
    "Copyright 2020 Acme Widgets Inc, all rights reserved": [ALL_RIGHTS_RESERVED_ID],
    re.sub("(Redistributions|Neither|THIS SOFTWARE IS)", r"\n\n1. \1", BSD)
    + f"\n\n{random_sentences(300, 1)}": ["BSD-3-Clause"],
    "This project is not licensed under the MIT License.": [],
    "It isn't released under GPL 3 or the MIT License. It is provided under the ISC licence.": [
        "ISC"
    ],
    "Like it or not. Licensed under MPL 2.0": ["MPL-2.0"],
    "They studied at Harvard or MIT, and wrote about the Apache License.": [],
}


def reference_tokenize(text: str) -> list[str]:
    text = text.lower()
    for pattern, replacement in REWRITE_RULES:
        text = re.sub(pattern, replacement, text)
    return [
        word
        for word in re.findall(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*", text)
        if word not in STOP_WORDS
    ]


TOKENIZED_TEMPLATES = {
    (licence, tuple(reference_tokenize(template))) for licence, template in TEMPLATES
}


def brute_force_licence_match(text: str, percent: int) -> tuple:
    words = reference_tokenize(text)
    matches = []
    selected = []
    for licence, template in TOKENIZED_TEMPLATES:
        keywords = {
            *DISTINGUISHING_WORDS,
            *(
                word
                for word in reference_tokenize(licence)
                if word[0].isdigit() and word in template
            ),
        }
        bigrams = list(pairwise(template))
        hits = [
            (pos, bigram)
            for pos, bigram in enumerate(pairwise(words))
            if bigram in bigrams
        ]
        for start in {
            pos - offset
            for pos, bigram in hits
            for offset, template_bigram in enumerate(bigrams)
            if bigram == template_bigram
        }:
            window = words[max(start, 0) : start + len(template)]
            overlap = len(set(pairwise(window)) & set(bigrams))
            total = len(set(pairwise(window))) + len(set(bigrams))
            if 200 * overlap >= percent * total and keywords & set(
                window
            ) == keywords & set(template):
                rank = -2 * overlap / total, -overlap, licence
                matches.append(
                    (
                        max(start, 0),
                        start + len(template),
                        overlap * (2 * overlap / total),
                        template[0] == "or",
                        rank,
                    )
                )
    for match in sorted(matches):
        prev_end, prev_score = selected[-1][1:3] if selected else (-9, 0)
        if match[0] < prev_end:
            selected[-1] = match if match[2] > prev_score else selected[-1]
        elif not match[3] or match[0] <= prev_end + 3:
            selected.append(match)
    ranks = [match[-1] for match in selected]
    return (
        (min(ranks)[2], -min(ranks)[0], sorted({rank[2] for rank in ranks}))
        if ranks
        else (None, None, [])
    )


def test_detects_expected_licences_in_common_notices(spark):
    for text_format in (
        "{}",
        f"{random_sentences(40, 1)} {{}}\n{random_sentences(40, 2)}",
    ):
        actual = to_sorted_tuples(
            scan_licences(
                make_documents_df(spark, enumerate(map(text_format.format, NOTICES)))
            )
        )
        assert dict(zip(NOTICES, (row[3] for row in actual), strict=True)) == NOTICES


@pytest.mark.parametrize("percent", [60, 80])
def test_pruned_scan_matches_brute_force(spark, percent):
    rng, texts = random.Random(percent), []
    for n, (_, template) in enumerate(TEMPLATES):
        noisy_notice = " ".join(
            word if rng.random() < 0.88 else rng.choice(["", "other"])
            for word in template.split()
        )
        texts.append(
            rng.choice(["\n", "\n\n", " "]).join(
                [random_sentences(n % 30, n), noisy_notice, random_sentences(n % 3, -n)]
            )
        )
    actual = to_sorted_tuples(
        scan_licences(make_documents_df(spark, enumerate(texts)), min_percent=percent)
    )
    assert actual == [
        (doc_id, *brute_force_licence_match(text, percent))
        for doc_id, text in enumerate(texts)
    ]
    assert 20 < sum(row[1] is not None for row in actual) < len(texts)


def test_each_template_matches_only_its_own_licence(spark):
    standalone_templates = [
        (licence, template)
        for licence, template in TEMPLATES
        if not template.startswith("or ")
    ]
    result_df = scan_licences(
        make_documents_df(
            spark, enumerate(template for _, template in standalone_templates)
        )
    )
    assert [row[1:] for row in to_sorted_tuples(result_df)] == [
        (licence, 1.0, [licence]) for licence, _ in standalone_templates
    ]


def test_handles_edge_case_rows(spark):
    dual_notice = (
        "(c) 2020 Someone. ALL RIGHTS RESERVED.\r\n# released under the MIT licence"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, dual_notice),
        (20, dual_notice),
        (20, dual_notice),
        (21, f"{random_sentences(100_000, 1)} {dual_notice}"),
    ]
    rows.append((22, f"{dual_notice}\n" * 3000))
    expected_match = ("MIT", 1.0, [ALL_RIGHTS_RESERVED_ID, "MIT"])
    unmatched_rows = [
        (doc_id, None, None, []) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    expected = [
        (None, *expected_match),
        *unmatched_rows,
        *((doc_id, *expected_match) for doc_id in (20, 20, 21, 22)),
    ]
    assert to_sorted_tuples(scan_licences(make_documents_df(spark, rows))) == expected
    assert scan_licences(make_documents_df(spark, [])).isEmpty()
    assert to_sorted_tuples(
        scan_licences(make_documents_df(spark, [(1, dual_notice)]), templates=[])
    ) == [(1, None, None, [])]


def test_job_detects_notices_without_python_udf_or_shuffle(spark, small_data):
    result_df = jobs.document_licences(spark, small_data)
    query = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|rights reserved')"
    expected = run_sql(small_data, query)
    assert to_sorted_tuples(
        result_df.filter("licence IS NOT NULL").select("doc_id")
    ) == to_sorted_tuples(expected)
    assert not re.search("Exchange|Python|Arrow|Join", get_physical_plan(result_df))
