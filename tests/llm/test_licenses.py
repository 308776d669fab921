"""Tests for license detection on a sample file tree, with cosine similarities checked against dense vectors."""

import math
import re
import textwrap
from collections import Counter

import pytest

from passata.llm.license_templates import TEMPLATES
from passata.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows

MIT_GRANT = dict(TEMPLATES)["MIT"]
GPL_HEADER = """\
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
print("hello")
"""

LONG_TITLE = "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"
LONG_TERMS = "\n\n".join(
    f"Made-up clause{n} on the warranty of matter{n}." for n in range(300)
)

# Each row is (path, text, expected license, path of the license file it is inherited from).
SOURCE_TREE = [
    ("a/LICENSE", f"Copyright (c) 2020 Someone\n\n{MIT_GRANT}", "MIT", None),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/main.py", "print(1)", "MIT", "a/LICENSE"),
    ("a/main.py", GPL_HEADER, "GPL-2.0", None),
    ("./a//deep/er/empty", "", "MIT", "a/LICENSE"),
    ("a/license.py", None, "MIT", "a/LICENSE"),
    (
        "a/vendor/COPYING.txt",
        "Licensed under the Apache License, Version 2.0.",
        "Apache-2.0",
        None,
    ),
    (
        "a/vendor/x/lib.c",
        "A driving licence is needed for the forklift.",
        "Apache-2.0",
        "a/vendor/COPYING.txt",
    ),
    (
        "a/vendor/long.txt",
        "word " * 200_000 + "end. Licensed under CC BY-NC 4.0. More prose.",
        "CC-BY-NC-4.0",
        None,
    ),
    ("a/secret/LICENCE.md", "Ask the authors first.", "NOASSERTION", None),
    ("a/secret/code.py", "", "NOASSERTION", "a/secret/LICENCE.md"),
    ("ab/other.py", "print(2)", None, None),
    ("c/LICENSE-MIT", "Released under the MIT License.", "MIT", None),
    ("c/LICENSE-ISC", "Released under the ISC License.", "ISC", None),
    ("c/tie.py", "", "ISC", "c/LICENSE-ISC"),
    ("e/LICENSE.LGPL", f"{LONG_TITLE}\n\n{LONG_TERMS}", "LGPL-3.0", None),
    ("f/LICENSE", " ".join(f"word{n}" for n in range(100_000)), "NOASSERTION", None),
    ("g/LICENSE", None, "NOASSERTION", None),
    (
        "h/COPYING",
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{LONG_TERMS}",
        "LGPL-2.0",
        None,
    ),
    (
        "i/COPYING",
        f"GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{LONG_TERMS}",
        "GPL-2.0",
        None,
    ),
    (
        "j/LICENSE",
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{LONG_TERMS}",
        "CC0-1.0",
        None,
    ),
    (
        "j/vector.hpp",
        "// Distributed under the Boost Software License, Version 1.0.",
        "BSL-1.0",
        None,
    ),
    ("d.rs", "// SPDX-License-Identifier: MPL-2.0\nfn main() {}", "MPL-2.0", None),
    (None, "All rights reserved.", "LicenseRef-Proprietary", None),
    (None, None, None, None),
]


def test_files_use_own_notice_or_inherit_from_nearest_directory(spark):
    files = documents(
        spark, SOURCE_TREE, "path string, text string, expected string, giver string"
    )
    scanned = scan_licenses(
        with_conflicting_columns(files).selectExpr("*", "0 AS license")
    )
    rows = collect_rows(scanned)
    assert len(rows) == len(SOURCE_TREE)
    for row in rows:
        origin = (
            (row["giver"] or row["path"], bool(row["giver"]))
            if row["expected"]
            else (None, None)
        )
        assert (row["license"], row["license_path"], row["inherited"]) == (
            row["expected"],
            *origin,
        ), row["path"]
    assert_conflicting_columns_preserved(rows)
    assert not re.search(
        "Python|Arrow|Pandas", scanned._jdf.queryExecution().executedPlan().toString()
    )


def test_similarity_matches_tf_idf_cosine_similarity(spark):
    templates = [
        ("A", "open license for all for ever"),
        ("B", "closed license for none"),
        ("B", "no license"),
    ]
    texts = [
        "An open license for all.",
        "License for none, none at all",
        "No license, no license",
        "license",
    ]

    def count_terms(text):
        words = re.findall(r"\w+", text.lower())
        return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])

    def unit_vector(text):
        postings = {
            term: {
                name for name, template in templates if term in count_terms(template)
            }
            for term in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + len(postings[t]))))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    files = documents(spark, zip(texts, texts), "path string, text string")
    for row in collect_rows(scan_licenses(files, templates, threshold=0.0)):
        vector = unit_vector(row["text"])
        cosine, name = max(
            (sum(vector[t] * w for t, w in unit_vector(text).items()), name)
            for name, text in templates
        )
        assert (row["license"], row["similarity"]) == (
            name,
            pytest.approx(cosine, abs=1e-6),
        )


def wrap_paragraphs(paragraphs, prefix, width=60):
    return textwrap.indent(
        "\n\n".join(textwrap.fill(p, width) for p in paragraphs),
        prefix,
        lambda line: True,
    )


def test_line_wrapped_headers_are_matched_in_full(spark):
    # The author name, code and prose around the licenses are synthetic test data.
    code = "\n".join(f"value{n} = call{n}()" for n in range(300))
    prose = " ".join(f"Word{n}." for n in range(300))
    rows = [("LICENSE", "Released under the ISC License.", "ISC")]
    for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "Unlicense"):
        header = [
            "All rights reserved.",
            "Written by Someone.",
            *re.split(r"(?<=\.) ", dict(TEMPLATES)[name]),
        ]
        texts = [
            f"{code}\n{wrap_paragraphs(header, '# ')}\n{code}",
            f"/*\n{wrap_paragraphs(header, ' * ')}\n */\n{code}".replace("\n", "\r\n"),
            f'"""{prose}\n\n{wrap_paragraphs(header, "")}\n"""\n{code}',
            "\n".join(
                f"/* {line} */" for line in wrap_paragraphs(header, "").splitlines()
            ),
            "\n\n".join(wrap_paragraphs([paragraph], "// ") for paragraph in header),
        ]
        rows += [(f"{name}/{i}.src", text, name) for i, text in enumerate(texts)]
    for row in collect_rows(
        scan_licenses(
            documents(spark, rows, "path string, text string, expected string")
        )
    ):
        assert (row["license"], row["inherited"]) == (row["expected"], False), row[
            "path"
        ]
        assert row["similarity"] > 0.85, row["path"]


def test_notices_match_across_lines_and_override_all_rights_reserved(spark):
    # All notices are synthetic test data.
    distractors = " ".join(f"Door{n} needs permission{n}." for n in range(50))
    rows = [
        ("LICENSE", "Released under the ISC License.", "ISC"),
        ("split_cue.py", "# CC\n# BY-SA 4.0", "CC-BY-SA-4.0"),
        (
            "crowded.txt",
            f"All rights reserved. {distractors} Released under the\nMIT License.",
            "MIT",
        ),
        (
            "pointer.go",
            "// All rights reserved.\n// Use is governed by a license kept in the top folder.",
            "ISC",
        ),
    ]
    for row in collect_rows(
        scan_licenses(
            documents(spark, rows, "path string, text string, expected string")
        )
    ):
        assert row["license"] == row["expected"], row["path"]
