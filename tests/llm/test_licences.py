import math
import re
import textwrap
from collections import Counter

import pytest

from botwatch.llm.licence_texts import TEMPLATES
from botwatch.llm.licences import TemplateMatcher, scan_licences
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import collect_sorted

FILES_SCHEMA = "doc_id long, path string, text string"
MATCHER = TemplateMatcher(TEMPLATES, 0.8)
LONGEST_TEMPLATES = {
    licence: text for licence, text in sorted(TEMPLATES, key=lambda pair: len(pair[1]))
}
SAMPLE_CODE = (
    "def total(values):\n    return sum(value for value in values if value)\n" * 40
)


def make_licence_header(text: str) -> str:
    # The copyright holder is fictitious.
    return "".join(
        f"# {line}\n" for line in ["Copyright 2021 Jo Example", *text.split("\n")]
    )


@pytest.mark.parametrize("licence", LONGEST_TEMPLATES)
def test_matches_every_template_standalone_and_as_header(licence):
    for text in (text for name, text in TEMPLATES if name == licence):
        assert MATCHER(text)["licence"] == licence
        assert MATCHER(make_licence_header(text) + SAMPLE_CODE)["licence"] == licence


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        (
            "All rights reserved.\n\n" + LONGEST_TEMPLATES["BSD-3-Clause"],
            "BSD-3-Clause",
        ),
        ("This project is distributed under the MIT license", "MIT"),
        (
            "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n" + SAMPLE_CODE,
            "GPL-3.0",
        ),
        ("Apache License\nVersion 2.0, January 2004\n\n" + SAMPLE_CODE, "Apache-2.0"),
        (SAMPLE_CODE * 200 + "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Er kam mit", None),
        ("mit mit mit mit mit", None),
        ("Mit.", None),
        ("You need a license to fish in the general area.", None),
        (SAMPLE_CODE, None),
        *[(text, None) for text in EDGE_CASE_TEXTS],
    ],
    ids=lambda value: repr(value)[:24],
)
def test_classifies_non_template_texts(text, licence):
    assert (MATCHER(text) or {}).get("licence") == licence


@pytest.mark.parametrize("licence", ["MIT", "BSD-2-Clause", "BSD-3-Clause"])
@pytest.mark.parametrize("header", ['"""\n{}\n"""\n', "/*\n{}\n*/\n", "\n{}\n\n"])
def test_detects_header_with_blank_lines_in_long_file(licence, header):
    paragraphs = "\n\n".join(
        map(textwrap.fill, textwrap.wrap(LONGEST_TEMPLATES[licence], 350))
    )
    code = "".join(f"value_{i} = compute_{i}()\n" for i in range(2000))
    result = MATCHER(header.format(paragraphs) + code)
    assert result == {"licence": licence, "cosine": pytest.approx(1), "line_no": 1}


def test_cosine_matches_tf_idf_reference():
    templates = [("A", "red green green blue"), ("B", "red black")]
    idf = dict.fromkeys(["green", "blue", "black"], 1 + math.log(2))

    def compute_tf_idf(text):
        counts = Counter(re.findall(r"\w+", text))
        return {
            term: (1 + math.log(n)) * idf.get(term, 1) for term, n in counts.items()
        }

    a = compute_tf_idf(templates[0][1])
    b = compute_tf_idf("green blue red red pink")
    dot = sum(weight * b.get(term, 0) for term, weight in a.items())
    result = TemplateMatcher(templates, 0.5)("green blue red red pink")
    assert result["cosine"] == pytest.approx(
        dot / math.hypot(*a.values()) / math.hypot(*b.values())
    )


def test_files_inherit_from_nearest_directory_with_licence_file(spark, many_tasks):
    files = [
        (1, "app/LICENSE", LONGEST_TEMPLATES["MIT"]),
        (2, "app/src/deep/main.py", SAMPLE_CODE),
        (3, "app/vendor/COPYING.txt", LONGEST_TEMPLATES["GPL-2.0"]),
        (4, "./app//vendor/lib/x.c", None),
        (5, "app/vendor/lib/y.c", make_licence_header(LONGEST_TEMPLATES["Apache-2.0"])),
        (6, "app/src/LICENSE", "to be decided"),
        (7, "application/main.py", SAMPLE_CODE),
        (8, None, "All rights reserved."),
        (9, None, None),
        (10, "", ""),
        (11, "application/license.py", make_licence_header(LONGEST_TEMPLATES["ISC"])),
        (None, "app/notes", ""),
        *[(12, "app/crowded/file", "")] * 600,
    ]
    scanned = scan_licences(table(spark, files, FILES_SCHEMA))
    actual = collect_sorted(scanned, "doc_id", "origin", "licence", "found_in")
    inherited_mit = ("inherited", "MIT", "app/LICENSE")
    assert actual == [
        (None, *inherited_mit),
        (1, "own", "MIT", "app/LICENSE"),
        (2, *inherited_mit),
        (3, "own", "GPL-2.0", "app/vendor/COPYING.txt"),
        (4, "inherited", "GPL-2.0", "app/vendor/COPYING.txt"),
        (5, "own", "Apache-2.0", "app/vendor/lib/y.c"),
        (6, *inherited_mit),
        (7, None, None, None),
        (8, "own", "LicenseRef-Proprietary", None),
        (9, None, None, None),
        (10, None, None, None),
        (11, "own", "ISC", "application/license.py"),
        *[(12, *inherited_mit)] * 600,
    ]


def test_inherits_root_licence_and_breaks_ties_by_path(spark):
    files = [
        (1, "LICENSE.md", LONGEST_TEMPLATES["MIT"]),
        (2, "COPYING", LONGEST_TEMPLATES["MIT"]),
        (3, "a/b", ""),
    ]
    scanned = scan_licences(table(spark, files, FILES_SCHEMA))
    assert collect_sorted(scanned, "doc_id", "found_in")[2] == (3, "COPYING")
    assert collect_sorted(scan_licences(table(spark, [], FILES_SCHEMA))) == []
