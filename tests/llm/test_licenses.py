"""Test license inheritance, and check license matching against a reference cosine similarity.

The files and copyright holders are synthetic; the license texts are real.
"""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, table
from tests.support import collect_sorted_rows
from weeklymart.llm.license_templates import (
    CITATION_FORMATS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LICENSE_TEXTS,
)
from weeklymart.llm.licenses import UNRECOGNISED, _best_templates, scan_licenses


def header(license_id, comment_prefix):
    lines = [
        "Copyright 2020 Some Owner. All rights reserved.",
        "",
        *textwrap.wrap(" ".join(LICENSE_TEXTS[license_id].split())),
    ]
    return "".join(f"{comment_prefix} {line}\n" for line in lines) + "\nimport things\n"


PARAPHRASED_NOTICE = (
    "the whole tool is licensed under version 2.0 of the apache license"
)
NOTICES = {
    **{header(license_id, "#"): license_id for license_id in LICENSE_TEXTS},
    f"{random_text(1, 500)}\n/* {LICENSE_TEXTS['ISC']} */\n{random_text(2, 500)}": "ISC",
    "// SPDX-License-Identifier: LGPL-2.1\nAll rights reserved.": "LGPL-2.1",
    f"{random_text(3, 100_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    f"{random_text(4)}. Released under the MIT License. {random_text(5)}": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "ISC License\nMIT License": "ISC",
    PARAPHRASED_NOTICE: "Apache-2.0",
    "She lost her driving licence, and with it the permission to drive.": None,
}
HEADERS = {
    "/**\n * Copyright (c) Some Owner, Inc. and affiliates.\n *\n"
    " * This source code is licensed under the MIT license found in the\n"
    " * LICENSE file in the root directory of this source tree.\n */": "MIT",
    "# Copyright (C) 2005-2024 Some Owner\n#\n# This module is part of SQLAlchemy and is released under\n"
    "# the MIT License: https://www.opensource.org/licenses/mit-license.php": "MIT",
    "// Licensed to the .NET Foundation under one or more agreements.\n"
    "// The .NET Foundation licenses this file to you under the MIT license.": "MIT",
    "// The .NET Foundation licenses this file to you under the Apache 2.0 License.": "Apache-2.0",
    "# Distributed under the terms of the MIT License.": "MIT",
    '__license__ = "MIT"': "MIT",
    "# Author: Some Owner\n# License: BSD 3 clause": "BSD-3-Clause",
    "# This source code is licensed under the license found in the\n# LICENSE file in the root directory.": None,
    "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.": None,
    "# This source code is licensed under the": None,
    "# Distributed under the terms of the": None,
    "# licenses this file to you under the": None,
    **{f"# {citation_format.format('')}": None for citation_format in CITATION_FORMATS},
}
FULL_TEXTS = {
    path.stem: path.read_text()
    for path in (Path(__file__).parent / "license_texts").iterdir()
}
FILE_TREE = {
    "a/LICENSE": (LICENSE_TEXTS["MIT"], "MIT", "license_file", "a/LICENSE"),
    "a/x.py": ("", "MIT", "inherited", "a/LICENSE"),
    "./a//deep/er/x.py": (None, "MIT", "inherited", "a/LICENSE"),
    "a/own.py": (header("GPL-2.0", "//"), "GPL-2.0", "notice", "a/own.py"),
    "a/license.py": ("code", "MIT", "inherited", "a/LICENSE"),
    "a/vendor/COPYING.txt": (
        "Apache License\nVersion 2.0",
        "Apache-2.0",
        "license_file",
        "a/vendor/COPYING.txt",
    ),
    "a/vendor/COPYRIGHT": (
        "Some Owner",
        UNRECOGNISED,
        "license_file",
        "a/vendor/COPYRIGHT",
    ),
    "a/vendor/lib/x.c": ("code", "Apache-2.0", "inherited", "a/vendor/COPYING.txt"),
    "a/vendored/x.c": ("code", "MIT", "inherited", "a/LICENSE"),
    "a/secret/Licence.md": (None, UNRECOGNISED, "license_file", "a/secret/Licence.md"),
    "a/secret/x.c": ("code", UNRECOGNISED, "inherited", "a/secret/Licence.md"),
    "ab/x.py": ("code", None, "none", None),
    "": ("code", None, "none", None),
    None: ("MIT License", "MIT", "notice", None),
}


@pytest.fixture(
    scope="module", params=[{}, {"min_similarity": 0.5}], ids=["default", "lenient"]
)
def found(spark_as_if_large, request):
    rows = [
        (doc_id, f"notices/{doc_id}.txt", text) for doc_id, text in enumerate(NOTICES)
    ]
    rows += [(None, path, text) for path, (text, *_) in FILE_TREE.items()] * 2
    return scan_licenses(
        table(spark_as_if_large, "files", rows), **request.param
    ).collect()


def test_detects_notices_anywhere_in_file(found):
    licenses = {row.doc_id: row.license for row in found}
    assert [licenses[doc_id] for doc_id in range(len(NOTICES))] == list(
        NOTICES.values()
    )


@pytest.mark.parametrize("path", FILE_TREE)
def test_inherits_from_nearest_license_file(found, path):
    assert [
        (row.license, row.basis, row.license_path) for row in found if row.path == path
    ] == [FILE_TREE[path][1:]] * 2


def test_similarity_matches_reference_tfidf_cosine(found):
    def count_terms(text):
        words = re.findall(r"[^\W_]+(?:\.\d+)?", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text):
        idf = {
            term: 1 + math.log((1 + len(dict(TEMPLATES))) / (1 + doc_freq.get(term, 1)))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return Counter({term: weight / norm for term, weight in weights.items()})

    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in count_terms(text)
        }
    )
    query_vector = compute_tfidf(PARAPHRASED_NOTICE)
    max_similarity = max(
        sum(weight * query_vector[term] for term, weight in compute_tfidf(text).items())
        for _, text in TEMPLATES
    )
    doc_id = list(NOTICES).index(PARAPHRASED_NOTICE)
    assert [row.similarity for row in found if row.doc_id == doc_id] == [
        pytest.approx(max_similarity, abs=1e-6)
    ]


def test_inherits_root_license_matched_by_custom_template(spark):
    files_df = table(
        spark,
        "files",
        [(1, "LICENSE", "Do as you please"), (2, "x/y/z", "code"), (3, None, "code")],
    )
    licenses_df = scan_licenses(files_df, [("Own", "do as you please")])
    assert collect_sorted_rows(licenses_df, "doc_id", "license", "similarity") == [
        (1, "Own", 1.0),
        (2, "Own", 1.0),
        (3, None, None),
    ]


def test_detects_every_template_as_header(spark):
    texts = [
        f"# Copyright 2020 Some Owner\n# {' '.join(text.split())}\nimport things\n"
        for _, text in TEMPLATES
    ]
    licenses_df = scan_licenses(
        table(
            spark, "files", [(doc_id, None, text) for doc_id, text in enumerate(texts)]
        )
    )
    assert collect_sorted_rows(licenses_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (name, _) in enumerate(TEMPLATES)
    ]


def test_detects_common_headers_and_full_texts_by_default(spark):
    rows = [
        (doc_id, None, f"{text}\nimport things\n")
        for doc_id, text in enumerate(HEADERS)
    ]
    rows += [(None, f"{name}/LICENSE", text) for name, text in FULL_TEXTS.items()]
    rows += [(None, f"{name}/x.c", "code") for name in FULL_TEXTS]
    licenses = {
        row.path or row.doc_id: row.license
        for row in scan_licenses(table(spark, "files", rows)).collect()
    }
    assert {text: licenses[doc_id] for doc_id, text in enumerate(HEADERS)} == HEADERS
    assert [licenses[f"{name}/x.c"] for name in FULL_TEXTS] == list(FULL_TEXTS)


def test_detects_custom_template_notices_in_any_language(spark):
    files_df = table(
        spark,
        "files",
        [
            (1, "a.py", "# Do as you please\ncode"),
            (2, "b.c", "/* Für alle frei */ code"),
        ],
    )
    licenses_df = scan_licenses(
        files_df, [("Own", "do as you please"), ("Frei", "Für alle frei")]
    )
    assert collect_sorted_rows(licenses_df, "doc_id", "license", "basis") == [
        (1, "Own", "notice"),
        (2, "Frei", "notice"),
    ]


@pytest.mark.parametrize("min_similarity", [0.3, 0.6])
def test_pruning_preserves_all_matches(spark, min_similarity):
    rng = random.Random(0)
    tokenized_templates = [
        re.findall(r"[^\W_]+(?:\.\d+)?", text.lower()) for _, text in TEMPLATES
    ]
    texts = [
        " ".join(word for word in words if len(word) <= rng.randint(2, 12))
        for words in tokenized_templates * 3
    ]
    texts += [
        f"{text} {random_text(seed, rng.randint(1, 9))}"
        for seed, text in enumerate(texts)
    ]
    files_df = table(
        spark, "files", [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    no_pruning_patches = {
        "_cues": lambda *_: set().union(*tokenized_templates),
        "_is_familiar": lambda *_: F.lit(True),
    }
    with patch.multiple("weeklymart.llm.licenses", **no_pruning_patches):
        unpruned_rows = collect_sorted_rows(
            scan_licenses(files_df, min_similarity=min_similarity)
        )
    assert (
        collect_sorted_rows(scan_licenses(files_df, min_similarity=min_similarity))
        == unpruned_rows
    )


def test_skips_scoring_passages_with_low_template_overlap(spark):
    low_overlap_passages = [
        "Submit it to the end.",
        "It was " * 60 + " ".join(f"x{i}" for i in range(100)),
    ]
    files_df = table(
        spark,
        "files",
        [
            (
                1,
                "a.txt",
                "\n".join([*low_overlap_passages, "Released under the MIT License."]),
            )
        ],
    )
    with patch(
        "weeklymart.llm.licenses._best_templates", wraps=_best_templates
    ) as scoring_spy:
        assert collect_sorted_rows(
            scan_licenses(files_df), "license", "similarity"
        ) == [("MIT", 1.0)]
    scored_passages = {row.passage for row in scoring_spy.call_args.args[0].collect()}
    assert not scored_passages & {passage.lower() for passage in low_overlap_passages}


@pytest.mark.parametrize("min_similarity", [0.4, 0.6])
def test_pruning_preserves_all_matches_with_repeated_words(spark, min_similarity):
    rng = random.Random(1)
    tokenized_templates = [
        re.findall(r"[^\W_]+(?:\.\d+)?", text.lower()) for _, text in TEMPLATES
    ]
    noise = [
        rng.choices(
            ["q", "qq", "qqq", "the"][: rng.randint(1, 4)], k=rng.randint(0, 12)
        )
        for _ in tokenized_templates
    ]
    texts = [
        " ".join(words * rng.randint(1, 4) + noise_words)
        for words, noise_words in zip(tokenized_templates, noise)
    ]
    files_df = table(
        spark, "files", [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    )
    no_pruning_patches = {
        "_cues": lambda *_: set().union(*tokenized_templates),
        "_is_familiar": lambda *_: F.lit(True),
    }
    with patch.multiple("weeklymart.llm.licenses", **no_pruning_patches):
        unpruned_rows = collect_sorted_rows(
            scan_licenses(files_df, min_similarity=min_similarity)
        )
    assert (
        collect_sorted_rows(scan_licenses(files_df, min_similarity=min_similarity))
        == unpruned_rows
    )


def test_ignores_bare_version_numbers_and_isolated_keywords(spark):
    rows = [
        (1, "a.py", '__version__ = "2.0"'),
        (2, "NEWS", "## Version 2.0\n\nFaster."),
        (3, "b", "Er kommt\nmit."),
    ]
    assert (
        collect_sorted_rows(scan_licenses(table(spark, "files", rows)), "basis")
        == [("none",)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, "files", [])).isEmpty()
