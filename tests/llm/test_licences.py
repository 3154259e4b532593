"""Tests for licence detection. All named copyright holders are fictional."""

import hashlib
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from padron.llm.jobs.corpus import licence_report
from padron.llm.licence_catalogue import ALL_RIGHTS_RESERVED, known_licences
from padron.llm.licences import scan_licences
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_df

MIT, BSD, MPL = (
    (files("padron.llm") / "licence_texts" / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "MPL-2.0")
)
SYSTEM_LICENCES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_matching_tolerates_only_insignificant_changes(spark):
    commented_mit = textwrap.indent(textwrap.fill(MIT, 50), " * ").replace("\n", "\r\n")
    renumbered_bsd = BSD.replace("1.", "a)").replace("2.", "(ii)").replace("3.", "*")
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2020 Ana Example\n\n{MIT}",
            ["MIT"],
            True,
        ),
        (f"/*\n * © Example\n{commented_mit}\n */", ["MIT"], True),
        (
            MIT.upper().replace("SUBLICENSE", "SUB-LICENCE").replace(" AND ", " & "),
            ["MIT"],
            True,
        ),
        (
            f"Copyright 1999 Example\nAll rights reserved.\n\n{renumbered_bsd}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            BSD.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR"),
            ["BSD-3-Clause"],
            True,
        ),
        (
            f"{generate_text(1, 50_000)}\n\n{MPL.replace('https', 'http')}\nmore",
            ["MPL-2.0"],
            False,
        ),
        (
            "// SPDX-License-Identifier: ISC\ncode\nReleased under GPLv2",
            ["GPL-2.0", "ISC"],
            False,
        ),
        (MIT.replace("without restriction", "with restriction"), [], False),
        (f"{MIT}\nThe Software shall be used for good.", [], False),
        ("It is not released under the MIT License.", [], False),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    assert_same_rows(
        scan_licences(docs).select("doc_id", "licences", "whole_text"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_detects_multi_paragraph_licences_in_code_and_documentation(spark):
    def comment_out(text: str, prefix: str) -> str:
        return textwrap.indent(text, prefix, lambda line: True)

    notice = "A small tool.\nCopyright (c) 2020 Ana Example\n\n"
    code = "total = one + two\n"
    cases = [
        (f"/*\n{comment_out(notice + BSD, ' * ')} */\n{code}", ["BSD-3-Clause"]),
        (f"{code}{comment_out(MIT, '// ')}{code}".replace("\n", "\r\n"), ["MIT"]),
        (f'"""{MIT}"""\n{code}<!--\n{BSD}-->', ["BSD-3-Clause", "MIT"]),
        (
            f"# Tool\n\n{generate_text(1, 50)}\n\n## Licence\n\n{MIT}\n## Thanks\n\nTo all.",
            ["MIT"],
        ),
        (comment_out(code * 20_000 + notice + MIT, "# ") + code, ["MIT"]),
        (comment_out(f"{notice}{MIT}\nIt shall be used for good.\n", "# ") + code, []),
    ]
    assert_same_rows(
        scan_licences(documents(spark, enumerate(text for text, _ in cases))).select(
            "doc_id", "licences", "whole_text"
        ),
        [(doc_id, licences, False) for doc_id, (_, licences) in enumerate(cases)],
    )


@pytest.mark.skipif(not SYSTEM_LICENCES.is_dir(), reason="needs Debian's licence texts")
def test_long_licences_match_with_or_without_appendix(spark):
    names = ("Apache-2.0", "GPL-3", "LGPL-3", "MPL-2.0")
    apache, gpl, lgpl, mpl = ((SYSTEM_LICENCES / name).read_text() for name in names)
    cases = [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2021 Ana Example"),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX:")[0].replace("License", "Licence"), "Apache-2.0"),
        (textwrap.indent(gpl.upper(), "# ").replace("\n", "\r\n"), "GPL-3.0"),
        (lgpl, "LGPL-3.0"),
        (mpl, "MPL-2.0"),
        (gpl.replace("You may not convey", "You may convey"), None),
    ]
    result_df = scan_licences(documents(spark, enumerate(text for text, _ in cases)))
    assert_same_rows(
        result_df.select("doc_id", "licence", "whole_text"),
        [
            (doc_id, licence, licence is not None)
            for doc_id, (_, licence) in enumerate(cases)
        ],
    )


def test_strips_copyright_statement_and_keeps_rest_of_line(spark):
    single_line_mit = " ".join(MIT.split())
    reserved = [ALL_RIGHTS_RESERVED]
    cases = [
        (
            "Copyright 2020 Ana. Licensed under the Apache License, Version 2.0.",
            ["Apache-2.0"],
        ),
        ("Copyright (c) 2020 Acme. All rights reserved.", reserved),
        ("Inicio | © 2019-2021 Acme, Inc. | All rights reserved", reserved),
        (
            f"Copyright (c) 2020 Ana B. Example <ana@correo.example>. {single_line_mit}",
            ["MIT"],
        ),
        (f"MIT License Copyright (c) 2020 Ana Example {single_line_mit}", ["MIT"]),
        (
            f"© 2020 Acme. All rights reserved. {' '.join(BSD.split())}",
            ["BSD-3-Clause"],
        ),
        (f"© 2020 {generate_text(1, 5_000)}", []),
    ]
    results = scan_licences(
        documents(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.licences) for row in results], enumerate(c[1] for c in cases)
    )
    canonical_text = generate_text(1, 5_000).replace(" ", "").encode()
    assert max(results).canonical_sha256 == hashlib.sha256(canonical_text).hexdigest()


@pytest.mark.skipif(not SYSTEM_LICENCES.is_dir(), reason="needs Debian's licence texts")
def test_real_licences_match_with_named_holder_or_leading_paragraph(spark):
    regents_bsd, gpl = (
        (SYSTEM_LICENCES / name).read_text() for name in ("BSD", "GPL-3")
    )
    acme_bsd = BSD.replace("the copyright holder nor", "Acme S.A. nor")
    acme_bsd = acme_bsd.replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "ACME\nS.A.")
    cases = [
        (acme_bsd, ["BSD-3-Clause"], []),
        (regents_bsd, ["BSD-3-Clause"], []),
        (f"{generate_text(1, 50)}\n\n{MIT}", ["MIT"], []),
        (f"{generate_text(1, 50)}\n\n{gpl}", ["GPL-3.0"], ["GPL-3.0-or-later"]),
        (
            f"{generate_text(1, 50)}\n\n{MIT}\nThe Software shall be used for good.",
            [],
            ["MIT"],
        ),
        (acme_bsd.replace("without specific prior", "with or without"), [], []),
        (
            f"{generate_text(1, 50)}\n\n{MIT.replace('free of charge', 'for a fee')}",
            [],
            [],
        ),
    ]
    result_df = scan_licences(documents(spark, enumerate(text for text, *_ in cases)))
    assert_same_rows(
        result_df.select("doc_id", "licences", "possibly_amended"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_report_matches_brute_force_sentence_span_lookup(spark, sample_rows, tmp_path):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower())).replace("licence", "license")

    lookup = {
        normalize(text): licence for licence, text in known_licences(spark).collect()
    }
    plain_texts = [
        text
        for _, text in sample_rows[:300]
        if not re.search(r"(?i)copyright|©|\(c\)", text)
    ]
    licence_texts = [MIT, BSD, MPL, *NOTICES, MIT.replace("free", "libre")]
    texts = [
        "\n\n".join([plain_texts[n], licence_texts[n % 9], "Fin" * (n % 2)])
        for n in range(40)
    ]
    rows = list(enumerate(plain_texts + texts))
    expected = []
    for doc_id, text in rows:
        sentences = [
            sentence
            for sentence in map(normalize, re.split(r"\. |\n", text))
            if sentence
        ]
        spans = {
            "".join(sentences[i : i + n])
            for i in range(len(sentences))
            for n in range(1, 30)
        }
        expected.append(
            (doc_id, sorted({lookup[span] for span in spans & lookup.keys()}))
        )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    results = licence_report(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(r.doc_id, sorted(r.licences + r.possibly_amended)) for r in results], expected
    )


def test_scans_repeated_copyright_markers_and_years_in_linear_time(spark):
    prefixes = [
        fragment * 200_000
        for fragment in ("© . ", "© 2020, ", "in no event shall ", ". ", "(c) ")
    ]
    docs = documents(
        spark, enumerate(f"{prefix}\n\nReleased under GPLv2" for prefix in prefixes)
    )
    assert_same_rows(
        scan_licences(docs).select("licences"), [(["GPL-2.0"],)] * len(prefixes)
    )


def test_loads_catalogue_from_directory_and_prefers_full_text_match(spark, tmp_path):
    clause = generate_text("clause", 20)
    terms = f"{generate_text('clause', 20)}\n\n{generate_text('rest', 40)}"
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "Clause-1.0.txt").write_text(clause)
    (tmp_path / "texts" / "Terms-2.0.txt").write_text(terms)
    docs = documents(spark, enumerate([clause, terms, MIT]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = licence_report(spark, str(tmp_path), f"{tmp_path}/texts")
    both_licences = ["Clause-1.0", "Terms-2.0"]
    assert_same_rows(
        result_df.select("doc_id", "licence", "licences"),
        [
            (0, "Clause-1.0", ["Clause-1.0"]),
            (1, "Terms-2.0", both_licences),
            (2, None, []),
        ],
    )


def test_canonical_licence_texts_are_unique(spark):
    results = scan_licences(known_licences(spark).toDF("doc_id", "text")).collect()
    assert all(row.licences == [row.doc_id] and row.whole_text for row in results)


def test_detects_notices_in_sample_data(spark, sample_dir, sample_rows):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    lookup = {normalize(notice): licence for notice, licence in NOTICES.items()}
    expected = [
        (
            doc_id,
            sorted(
                {
                    lookup[line]
                    for line in map(normalize, text.split("\n"))
                    if line in lookup
                }
            ),
        )
        for doc_id, text in sample_rows
    ]
    assert any(licences for _, licences in expected)
    assert_same_rows(
        licence_report(spark, sample_dir).select("doc_id", "licences"), expected
    )


def test_handles_edge_cases_with_custom_catalogue(spark):
    catalogue = make_df(
        spark,
        "licence text",
        [("Own", generate_text("repeated", 30)), ("Blank", None), (None, "x")],
    )
    assert_same_rows(
        scan_licences(documents(spark, EDGE_CASE_ROWS), catalogue).select(
            "doc_id", "licence"
        ),
        [
            (doc_id, "Own" if text == generate_text("repeated", 30) else None)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert scan_licences(documents(spark, []), catalogue).collect() == []
