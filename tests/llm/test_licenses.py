"""Tests for license detection in synthetic documents."""

import textwrap

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tillbook.llm.license_templates import TEMPLATES, LicenseTemplate
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.queries import license_statements

MIT = TEMPLATES[0].wording


def collect_license_results(spark, *texts):
    return [
        row
        for _, row in sorted(
            collect_by_doc_id(scan_licenses(make_corpus(spark, texts))).items()
        )
    ]


def test_distinguishes_all_templates_inside_code_comments(spark):
    comments = (
        textwrap.indent(textwrap.fill(template.wording.upper(), 50), "   * ")
        for template in TEMPLATES
    )
    results = collect_license_results(
        spark,
        *(f"{generate_text(1)}\n{comment}\n{generate_text(2)}" for comment in comments),
    )
    assert [row["licenses"] for row in results] == [
        [template.license] for template in TEMPLATES
    ]


def test_reports_span_and_minor_wording_differences(spark):
    reworded = MIT.replace("any person", "anybody")
    ((statement,),) = (
        row["statements"]
        for row in collect_license_results(spark, f"🎁 {reworded} {generate_text(1)}")
    )
    assert (statement["license"], statement["missing"], statement["added"]) == (
        "MIT",
        ["any", "person"],
        ["anybody"],
    )
    assert (statement["start"], statement["end"]) == (2, 1 + len(reworded))
    assert statement["saved_bytes"] > 200


def test_rejects_wording_that_changes_license_terms(spark):
    texts = [
        MIT.replace("hereby granted", "hereby not granted"),
        MIT.replace("rights to use", "noncommercial rights to use"),
        "Licensed under the Apache License, Version 1.1.",
        "This is not released under the MIT License.",
        "A driving licence gives no rights to the software in the car.",
    ]
    assert [row["licenses"] for row in collect_license_results(spark, *texts)] == [
        []
    ] * len(texts)


def test_unknown_version_does_not_mask_adjacent_notice(spark):
    unknown_notice = "Photo: Creative Commons Attribution-NonCommercial-ShareAlike 2.0."
    texts = [f"{unknown_notice} Text: {template.wording}." for template in TEMPLATES]
    texts += [f"Text: {template.wording}. {unknown_notice}" for template in TEMPLATES]
    licenses = [
        row["licenses"]
        for row in collect_license_results(spark, unknown_notice, *texts)
    ]
    assert licenses == [[]] + [[template.license] for template in TEMPLATES] * 2


def test_negated_notice_does_not_mask_later_notice_of_same_license(spark):
    text = "Icons are not under the MIT License. The code is released under the MIT License."
    ((statement,),) = (
        row["statements"] for row in collect_license_results(spark, text)
    )
    assert (statement["license"], statement["start"]) == ("MIT", text.rindex("under"))


def test_finds_all_statements_in_long_text(spark):
    notices = [
        "Released under the MIT Licence.",
        "All rights reserved.",
        "Licensed under CC BY-SA 4.0.",
    ]
    text = " ".join(f"{generate_text(i, i % 9)} {notices[i % 3]}" for i in range(300))
    (row,) = collect_license_results(spark, f"{text} {generate_text(1, 50_000)} {MIT}")
    licenses = [statement["license"] for statement in row["statements"]]
    assert licenses == ["MIT", "all-rights-reserved", "CC-BY-SA-4.0"] * 100 + ["MIT"]
    assert row["license"] == "MIT"


def test_sample_licenses_match_substring_search(spark, sample_tables):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0-only": "General Public License, version 3",
        "MIT": "MIT License",
        "all-rights-reserved": "All rights reserved",
    }
    results = collect_by_doc_id(license_statements(spark, sample_tables))
    for row in read_sample_rows(sample_tables):
        assert results[row["doc_id"]]["licenses"] == [
            name for name, notice in notices.items() if notice in row["text"]
        ]


def test_rejects_template_without_trigger_keyword(spark):
    with pytest.raises(ValueError, match="house"):
        scan_licenses(
            make_corpus(spark, []), [LicenseTemplate("house", "do as you please")]
        )


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_sorted_rows(
        scan_licenses(make_edge_case_corpus(spark)), "license", "licenses"
    ) == [(None, [])] * len(make_edge_case_rows())
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
