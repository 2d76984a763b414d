import random
import re

import pytest

from chronomart.llm import queries
from chronomart.llm.license_scan import scan_licenses
from chronomart.llm.license_templates import Template
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    reference_tokenize,
    read_stored_rows,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""


def brute_force_license_scan(doc_id, text):
    words = reference_tokenize(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *bounds, labels


def run_license_report(spark, data_dir, rows):
    create_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return queries.license_labels(spark, str(data_dir))


def test_automaton_matches_equivalent_regex(spark):
    markup = (
        "a <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>>"
        '<<var;name="x";original="y";match=".{0,4}">> c <<var;name="z";match="a a|b">>'
    )
    regex = re.compile("a(bc?b)?.{0,2}c(aa|b)")
    rng = random.Random(13)
    texts = ["".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(300)]
    docs = create_corpus(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    for row in scan_licenses(docs, [Template("test", 1.0, markup)]).collect():
        text, start_by_end = texts[row.doc_id], {}
        for start in range(len(text)):
            if ends := [
                end for end in range(len(text) + 1) if regex.fullmatch(text[start:end])
            ]:
                start_by_end.setdefault(max(ends), start)
        assert [(match.end, match.start) for match in row.matches] == list(
            start_by_end.items()
        )


def test_required_license_text_must_match_exactly(spark, tmp_path):
    cases = {
        ISC_GRANT.upper(): ("isc", 1.0),
        ISC_GRANT.replace("and/or", "and"): ("isc", 1.0),
        ISC_GRANT.replace("any purpose", "any peaceful purpose"): ("", 0.0),
        ISC_GRANT.replace("all copies", "all"): ("", 0.0),
        "Released under the MIT licence. All rights reserved": ("mit,reserved", 0.8),
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", 0.8),
        "Licensed under the Apache License, Version 2.0": ("apache-2.0", 0.8),
        "the GNU General Public License, version 3": ("gpl,gpl-3.0", 0.8),
        "a general public license": ("gpl", 0.5),
        "sie geht mit license": ("", 0.0),
    }
    rows = (
        run_license_report(spark, tmp_path, enumerate(cases))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.labels, row.score) for row in rows] == list(cases.values())


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        '<<var;match=".+">> a',
        "",
        "a <<b>>",
    ],
)
def test_rejects_invalid_templates(spark, markup):
    with pytest.raises(ValueError):
        scan_licenses(create_corpus(spark, []), [Template("test", 1.0, markup)])


def test_job_matches_brute_force(spark, medium_tables, tmp_path):
    rows = [
        *read_stored_rows(spark, medium_tables),
        *EDGE_CASE_ROWS,
        (-1, "all rights"),
        (-2, "reserved cc"),
    ]
    rows.append((-3, "by cc cc by_CC-BY écc by " * 20_000))
    report_df = run_license_report(spark, tmp_path, rows).drop("labels", "score")
    assert to_multiset(report_df) == to_multiset(
        brute_force_license_scan(*row) for row in rows
    )


def test_handles_empty_input(spark):
    assert scan_licenses(create_corpus(spark, [])).count() == 0
