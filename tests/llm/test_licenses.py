"""Test cosine similarity against dense TF-IDF vectors, and license inheritance in a synthetic file tree."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from retailspark.llm import __main__ as command_line
from retailspark.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from retailspark.llm.licenses import (
    UNKNOWN_LICENSE,
    match_templates,
    scan_licenses,
    build_similarity_prefilter,
)
from retailspark.operators.frames import create_metadata_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

FILE_SCHEMA = "doc_id bigint, repository string, path string, text string"

MIT_FILE = """Copyright (c) 2020 A Made-Up Author. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
GPL_HEADER = """# A made-up tool.
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

print("hello")
"""


def terms(text):
    words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())
    return Counter([*words, *zip(words, words[1:])])


def test_sparse_cosine_similarity_matches_dense(spark):
    passages = [
        MIT_FILE,
        GPL_HEADER,
        "Licensed under CC BY-NC 4.0.",
        f"license license {generate_text(50)}",
    ]
    template_counts = [terms(text) for _, text in TEMPLATES]
    term_counts = [*template_counts, *map(terms, passages)]
    vocabulary = list({term for doc_counts in term_counts for term in doc_counts})
    counts = np.array(
        [[doc_counts[term] for term in vocabulary] for doc_counts in term_counts]
    )
    idf = 1 + np.log(
        (1 + len(template_counts))
        / (1 + (counts[: len(template_counts)] > 0).sum(axis=0))
    )
    vectors = np.where(counts > 0, 1 + np.log(counts.clip(min=1)), 0) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors[len(template_counts) :] @ vectors[: len(template_counts)].T
    passages_df = create_metadata_table(
        spark, enumerate(passages), "passage int, text string"
    )
    matches = sorted(match_templates(passages_df, TEMPLATES).collect())
    assert [row.license for row in matches[:3]] == ["MIT", "GPL-2.0", "CC-BY-NC-4.0"]
    assert [row.similarity for row in matches] == pytest.approx(
        similarities.max(axis=1)
    )


def test_prefilter_accepts_templates_and_rejects_plain_prose():
    assert all(
        map(build_similarity_prefilter(TEMPLATES, 1.0), [text for _, text in TEMPLATES])
    )
    assert not any(
        map(
            build_similarity_prefilter(TEMPLATES, 0.6),
            [generate_text(9), generate_text(5000), ""],
        )
    )


def test_prefilter_has_no_false_negatives(spark):
    # Build synthetic corrupted notices by dropping, repeating and replacing words.
    rng = random.Random(0)
    passages = [
        "-".join(
            rng.choices(
                [word, "", f"{word} {word}", generate_text(1, rng.random())], weights
            )[0]
            for word in text.split()
        )
        for _, text in TEMPLATES
        for weights in ([20, 1, 1, 1], [4, 1, 1, 1], [1, 1, 0, 0], [2, 0, 0, 1])
    ]
    matches = match_templates(
        create_metadata_table(spark, enumerate(passages), "passage int, text string"),
        TEMPLATES,
    ).collect()
    for threshold in np.arange(21) / 20:
        matching_passages = [
            passages[row.passage] for row in matches if row.similarity >= threshold
        ]
        assert matching_passages and all(
            map(build_similarity_prefilter(TEMPLATES, threshold), matching_passages)
        )


def test_detects_notices_regardless_of_word_separators(spark):
    cases = [
        ("LICENSE", MIT_FILE, "MIT", "license_file"),
        ("essay", "Distributed under CC-BY-NC 4.0.", "CC-BY-NC-4.0", "notice"),
        ("poem", "All  rights\treserved.", RIGHTS_RESERVED, "notice"),
        ("art/LICENSE", "Released under CC-BY-SA 4.0.", "CC-BY-SA-4.0", "license_file"),
        ("art/a/b.c", "code", "CC-BY-SA-4.0", "inherited"),
    ]
    files_df = create_metadata_table(
        spark,
        [(doc_id, "one", *case[:2]) for doc_id, case in enumerate(cases)],
        FILE_SCHEMA,
    )
    assert [
        (row.license, row.origin) for row in sorted(scan_licenses(files_df).collect())
    ] == [case[2:] for case in cases]


def test_files_inherit_from_nearest_license_file_in_repository(spark):
    no_license = (None, None, None)
    cases = [
        ("one", "LICENSE", MIT_FILE, ("MIT", "license_file", "LICENSE")),
        ("one", "/src/./deep//down.py", "code", ("MIT", "inherited", "LICENSE")),
        ("one", "src/tool.py", GPL_HEADER, ("GPL-2.0", "notice", "src/tool.py")),
        (
            "one",
            "src/license.py",
            "a driving license test",
            ("MIT", "inherited", "LICENSE"),
        ),
        (
            "one",
            "lib/COPYING.txt",
            "Released under the ISC License.",
            ("ISC", "license_file", "lib/COPYING.txt"),
        ),
        ("one", "lib/a/b.c", "code", ("ISC", "inherited", "lib/COPYING.txt")),
        ("one", "library/b.c", "code", ("MIT", "inherited", "LICENSE")),
        (
            "one",
            "odd/LICENCE",
            "Ask us first.",
            (UNKNOWN_LICENSE, "license_file", "odd/LICENCE"),
        ),
        ("one", "odd/b.c", "code", (UNKNOWN_LICENSE, "inherited", "odd/LICENCE")),
        (
            "one",
            "book",
            f"{generate_text(60_000)} All rights reserved. {generate_text(9)}",
            (RIGHTS_RESERVED, "notice", "book"),
        ),
        ("two", "lib/b.c", "code", no_license),
        (
            "tie",
            "LICENSE-MIT",
            "SPDX-License-Identifier: MIT",
            ("MIT", "license_file", "LICENSE-MIT"),
        ),
        (
            "tie",
            "LICENSE-ISC",
            "SPDX-License-Identifier: ISC",
            ("ISC", "license_file", "LICENSE-ISC"),
        ),
        ("tie", "", "code", ("ISC", "inherited", "LICENSE-ISC")),
        (None, "LICENSE", MIT_FILE, ("MIT", "license_file", "LICENSE")),
        (None, "b.c", "code", no_license),
        ("one", None, "code", no_license),
        *[
            ("one", "notes", text, ("MIT", "inherited", "LICENSE"))
            for text in EDGE_CASE_TEXTS
        ],
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    files_df = create_metadata_table(
        spark, [(doc_id, *case[:3]) for doc_id, case in cases_with_ids], FILE_SCHEMA
    )
    rows = scan_licenses(with_conflicting_columns(files_df)).collect()
    assert Counter(
        (row.doc_id, row.license, row.origin, row.license_path) for row in rows
    ) == Counter((doc_id, *case[3]) for doc_id, case in cases_with_ids)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_metadata_table(spark, [], FILE_SCHEMA)).collect() == []


def test_cli_scans_files_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    files_df = create_metadata_table(
        spark,
        [(0, "one", "LICENSE", MIT_FILE), (1, "one", "a/b.c", "code")],
        FILE_SCHEMA,
    )
    command_line.main(
        [
            "licenses",
            "--input",
            write_tables(tmp_path, files=files_df),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert [row.license for row in spark.read.parquet(f"{tmp_path}/out").collect()] == [
        "MIT",
        "MIT",
    ]
