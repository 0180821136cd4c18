"""Test license detection and inheritance on synthetic repositories."""

import random
import re
import textwrap
from itertools import pairwise
from pathlib import Path, PurePosixPath

import numpy as np
import pytest

from tests.compare import collect_by_key, collect_sorted_rows
from wardlink.llm import licenses
from wardlink.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from wardlink.llm.licenses import UNRECOGNISED, scan_licenses
from wardlink.operators import joins
from wardlink.session import create_small_dataframe

FILES_SCHEMA = "doc_id bigint, path string, text string"
CODE = "total = sum(values)\n" * 50
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_detects_every_template_in_rewrapped_comment(spark):
    def make_source_with_header(text):
        header = textwrap.indent(textwrap.fill(text, 110), "# ")
        return (
            f"# Copyright 2020 Some Body. All rights reserved.\n#\n{header}\n\n{CODE}"
        )

    cases = [
        (name, make_source_with_header(text))
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    cases += [
        ("MIT", "A small tool. It is distributed under the MIT licence. Have fun."),
        ("GPL-2.0", "Available under the GNU General Public License version 2"),
        ("CC-BY-NC-SA-4.0", "Text is available under CC BY-NC-SA 4.0."),
        ("Apache-2.0", "Licensed under the Apache 2.0 license."),
        ("GPL-3.0", "Released under the GNU General Public License (GPLv3)."),
        (ALL_RIGHTS_RESERVED, "(c) 2020 Some Body. All rights reserved."),
        (None, "She lost her driving licence and asked for permission to appeal."),
        (None, CODE),
    ]
    files_df = create_small_dataframe(
        spark,
        [(n, f"{n}/a.py", text) for n, (_, text) in enumerate(cases)],
        FILES_SCHEMA,
    )
    expected = {n: name for n, (name, _) in enumerate(cases)}
    assert collect_by_key(scan_licenses(files_df), "doc_id", "license") == expected


def test_file_inherits_from_nearest_ancestor_license_file(spark):
    expected = {
        ("r/LICENSE", MIT): ("MIT", "own", "r/LICENSE"),
        ("r/a/b/c.py", CODE): ("MIT", "inherited", "r/LICENSE"),
        ("r/a/own.py", f"{CODE}# {APACHE}"): ("Apache-2.0", "own", "r/a/own.py"),
        ("r/a/license.py", CODE): ("MIT", "inherited", "r/LICENSE"),
        ("r/v/Copying.txt", APACHE): ("Apache-2.0", "own", "r/v/Copying.txt"),
        ("r/v/LICENSE-2", APACHE): ("Apache-2.0", "own", "r/v/LICENSE-2"),
        ("/r//v/./x/d.py", None): ("Apache-2.0", "inherited", "r/v/Copying.txt"),
        ("r/vv/d.py", ""): ("MIT", "inherited", "r/LICENSE"),
        ("r/w/LICENSE", "Ask us first."): (UNRECOGNISED, "own", "r/w/LICENSE"),
        ("r/w/e.py", CODE): (UNRECOGNISED, "inherited", "r/w/LICENSE"),
        ("other/f.py", CODE): (None, "none", None),
    }
    files_df = create_small_dataframe(
        spark, [(n, *file) for n, file in enumerate(expected)], FILES_SCHEMA
    )
    actual = collect_sorted_rows(
        scan_licenses(files_df), "doc_id", "license", "origin", "license_path"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "LICENSE", CODE * 2000 + MIT),
        (1, None, CODE),
        (2, "", None),
        (2, "", None),
    ]
    files_df = create_small_dataframe(spark, rows, FILES_SCHEMA).selectExpr(
        "*", "1 license", "2 directory", "3 id"
    )
    assert collect_sorted_rows(
        scan_licenses(files_df), "doc_id", "license", "origin"
    ) == [
        (None, "MIT", "own"),
        (1, None, "none"),
        *[(2, "MIT", "inherited")] * 2,
    ]
    assert scan_licenses(files_df.limit(0)).collect() == []


def test_file_with_unknown_spdx_id_does_not_inherit(spark):
    tagged_source = f"# SPDX-License-Identifier: BUSL-1.1\n{CODE}"
    rows = [(1, "r/LICENSE", MIT), (2, "r/a.py", tagged_source), (3, "r/b.py", CODE)]
    scanned_df = scan_licenses(create_small_dataframe(spark, rows, FILES_SCHEMA))
    assert collect_sorted_rows(scanned_df, "doc_id", "license", "origin") == [
        (1, "MIT", "own"),
        (2, UNRECOGNISED, "own"),
        (3, "MIT", "inherited"),
    ]


def scan_texts(spark, texts, column="license"):
    files_df = create_small_dataframe(
        spark, [(n, f"{n}/LICENSE", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    return [
        value
        for _, value in collect_sorted_rows(scan_licenses(files_df), "doc_id", column)
    ]


def test_matches_each_id_in_spdx_expression_independently(spark):
    expected = {
        "MIT-0": UNRECOGNISED,
        "GPL-2.0-or-later */": "GPL-2.0-or-later",
        "MIT AND GPL-3.0": "MIT AND GPL-3.0",
        "(mit or  Apache-2.0) AND BUSL-1.1-->": f"(MIT OR Apache-2.0) AND {UNRECOGNISED}",
        "GPL-2.0+ WITH Linux-syscall-note": "GPL-2.0+ WITH Linux-syscall-note",
        "ISC OR MIT\nSPDX-License-Identifier: CC0-1.0.": "(ISC OR MIT) AND CC0-1.0",
    }
    tags = [f"// SPDX-License-Identifier: {tag}\n{APACHE}" for tag in expected]
    assert scan_texts(spark, tags) == list(expected.values())


def test_license_version_without_template_is_unrecognised(spark):
    notices = [
        APACHE.replace("2.0", "1.1"),
        "Licensed under the Mozilla Public License, Version 1.1.",
        "This work is licensed under the Creative Commons Attribution 3.0 International License",
        TEMPLATES["GPL-3.0"][-1].replace("version 3", "version 1"),
        TEMPLATES["GPL-2.0"][-1].replace("GNU", "GNU Library"),
        "Released under the GNU General Public License.",
    ]
    assert set(scan_texts(spark, notices)) == {UNRECOGNISED}


@pytest.mark.skipif(
    not Path("/usr/share/common-licenses/MPL-1.1").exists(), reason="no full texts"
)
def test_full_license_texts_match_correct_id_or_are_unrecognised(spark):
    expected = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    expected |= {name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-3")}
    expected |= dict.fromkeys(
        ["LGPL-2", "GPL-1", "MPL-1.1", "GFDL-1.3", "Artistic"], UNRECOGNISED
    )
    texts = [Path("/usr/share/common-licenses", name).read_text() for name in expected]
    assert dict(zip(expected, scan_texts(spark, texts))) == expected


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    def extract_terms(text):
        words = re.findall(r"[a-z]+|[\d.]*\d", re.sub(r"\.0\b", "", text.lower()))
        return words + list(pairwise(words))

    notices = [
        "This tool is released under the MIT License",
        "Files here are licensed under the Apache License, Version 2.0",
        "Photos licensed under CC BY-SA 4.0",
    ]
    template_texts = [text for texts in TEMPLATES.values() for text in texts]
    vocabulary = list(
        {term for text in notices + template_texts for term in extract_terms(text)}
    )
    term_counts = np.array(
        [
            list(map(extract_terms(text).count, vocabulary))
            for text in notices + template_texts
        ]
    )
    terms_per_license = [
        {term for text in texts for term in extract_terms(text)}
        for texts in TEMPLATES.values()
    ]
    doc_freqs = np.array(
        [
            max(sum(term in terms for terms in terms_per_license), 1)
            for term in vocabulary
        ]
    )
    tfidf = (
        (term_counts > 0)
        * (1 + np.log(term_counts.clip(1)))
        * np.log(1 + len(TEMPLATES) / doc_freqs)
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    max_similarities = (tfidf[: len(notices)] @ tfidf[len(notices) :].T).max(axis=1)
    assert scan_texts(spark, notices, "cosine") == pytest.approx(
        max_similarities, abs=1e-6
    )


def test_inheritance_matches_directory_walk_without_broadcast(
    spark, monkeypatch, plan_of
):
    rng = random.Random(1)
    plans = []
    original_written_out = licenses.written_out
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        licenses,
        "written_out",
        lambda df: plans.append(plan_of(df)) or original_written_out(df),
    )

    def random_directory():
        return PurePosixPath(*rng.choices("abc", k=rng.randint(1, 5)))

    licensed_dirs = {random_directory() for _ in range(25)} - {PurePosixPath("a")}
    paths = [random_directory() / f"{n}.py" for n in range(400)]
    rows = [(n, str(path), CODE) for n, path in enumerate(paths)]
    rows += [(None, f"{directory}/LICENSE", MIT) for directory in licensed_dirs]
    scanned_df = scan_licenses(
        create_small_dataframe(spark, rows, FILES_SCHEMA)
    ).dropna(subset="doc_id")
    assert collect_by_key(scanned_df, "doc_id", "license_path") == {
        n: next(
            (f"{parent}/LICENSE" for parent in path.parents if parent in licensed_dirs),
            None,
        )
        for n, path in enumerate(paths)
    }
    assert "Join" in "".join(plans) and "Broadcast" not in "".join(
        [*plans, plan_of(scanned_df)]
    )
