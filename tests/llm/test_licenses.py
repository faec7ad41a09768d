import textwrap

from outskirts.llm import license_texts, queries
from outskirts.llm.licenses import builtin_licenses, read_licenses, scan_licenses
from outskirts.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    make_prose,
    collect_sorted,
    table,
)


def run_license_scan(spark, texts, licenses_df=None):
    result_df = scan_licenses(
        table(spark, list(enumerate(texts))), licenses_df or builtin_licenses(spark)
    )
    return [
        row[1:] for row in collect_sorted(result_df, "doc_id", "license", "licenses")
    ]


def test_each_builtin_variant_matches_only_its_license(spark):
    names, texts = zip(*license_texts.list_license_variants())
    assert [matches for _, matches in run_license_scan(spark, texts)] == [
        [name] for name in names
    ]


def test_matching_ignores_formatting_but_rejects_modified_terms(spark, any_limits):
    # The copyright holders are fictional, and the last three texts have deliberately modified terms.
    mit = license_texts.MIT
    bsd = license_texts.BSD_3_CLAUSE
    variants = {
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Ada Example\r\n{mit.upper()}": "MIT",
        textwrap.indent(
            "© Example Ltd\n" + textwrap.fill(mit.replace('"', "”"), 23), " * "
        ): "MIT",
        mit.replace("sublicense", "sub-licence").replace(
            " and associated", " & associated"
        ): "MIT",
        f"Copyright 1999 Example\nAll rights reserved.\n{bsd}".replace(
            "copyright holder", "copyright\nowner"
        )
        .replace("1.", "(a)")
        .replace("2.", "*")
        .replace("3.", "(c)"): "BSD-3-Clause",
        license_texts.APACHE_HEADER.replace("http:", "https:"): "Apache-2.0",
    }
    modified = [
        mit.replace("free of charge", "for a fee"),
        mit + "Not for use in space.",
        mit[:-40],
    ]
    assert [name for name, _ in run_license_scan(spark, [*variants, *modified])] == [
        *variants.values(),
        None,
        None,
        None,
    ]


def test_notice_must_match_entire_line(spark):
    notices = "// SPDX-License-Identifier: MPL-2.0\nreleased under the mit licence"
    texts = [
        f"{make_prose(200_000, 0)}\n{notices}\n{notices}",
        "It is not released under the MIT License.",
    ]
    assert run_license_scan(spark, texts) == [(None, ["MIT", "MPL-2.0"]), (None, [])]


def test_edge_case_rows_match_no_license(spark, tmp_path):
    # Synthetic licenses: two with identical terms, and one that is empty after normalization.
    for name, text in {
        "Own-2": "Do as you like.",
        "Own-1": "do as\nyou like",
        "Void": "...\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    licenses_df = read_licenses(spark, str(tmp_path))
    assert run_license_scan(
        spark, [*EDGE_CASE_TEXTS, "DO AS YOU LIKE"], licenses_df
    ) == [*[(None, [])] * 7, ("Own-1", ["Own-1"])]
    result_df = scan_licenses(
        table(spark, [(1, "!"), (1, "!"), (None, None)]), licenses_df
    )
    assert collect_sorted(result_df) == [(1, None, None, []), (None, None, None, [])]
    assert run_license_scan(spark, [], licenses_df) == [] and run_license_scan(
        spark, ["a"], licenses_df.limit(0)
    ) == [(None, [])]


def test_query_detects_notices_without_python_udfs(spark, data_dir):
    result_df = queries.document_licenses(spark, data_dir)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    documents = collect_sorted(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    markers = "icensed under", "MIT License", "rights reserved"
    expected = [
        (doc_id, any(marker in text for marker in markers))
        for doc_id, text in documents
    ]
    assert [
        (doc_id, bool(names))
        for doc_id, names in collect_sorted(result_df, "doc_id", "licenses")
    ] == expected


def test_british_and_american_spellings_match_same_license(spark):
    # Both license texts are synthetic.
    american = (
        "In its judgment the Center may analyze, categorize, optimize and practice labeled artifacts of the catalog,"
        " to fulfill canceled labor in favor of noncommercial modeling, for ten percent of each sublicense."
    )
    british = (
        "In its judgement the Centre may analyse, categorise, optimise and practise labelled artefacts of the"
        " catalogue, to fulfil cancelled labour in favour of non-commercial modelling, for ten per cent of each"
        " sub-licence."
    )
    licenses_df = spark.createDataFrame(
        [("Made-Up-1.0", american)], "license string, text string"
    )
    documents_df = table(
        spark, [(1, american), (2, british), (3, british.replace("may", "may not"))]
    )
    result_df = scan_licenses(documents_df, licenses_df)
    assert collect_sorted(result_df, "doc_id", "license") == [
        (1, "Made-Up-1.0"),
        (2, "Made-Up-1.0"),
        (3, None),
    ]
