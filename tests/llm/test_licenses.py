"""The copyright holders and altered licences here are made up for the tests."""

import hashlib
import textwrap

import pyarrow as pa

from laurel.llm.license_texts import MIT, LICENSE_TEXTS, catalogue
from laurel.llm.licenses import scan_licenses
from laurel.llm.queries import license_matches, read_table
from tests.llm.corpus import (
    column,
    documents,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
)

KNOWN_LICENSE_SCHEMA = pa.schema([("license_id", pa.string()), ("text", pa.string())])


def test_identifies_every_license_in_the_catalogue(spark):
    license_ids, texts = zip(*catalogue())
    assert column(
        in_order(scan_licenses(documents(spark, texts))), "license_id"
    ) == list(license_ids)


def test_matching_ignores_formatting_but_not_wording(spark):
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    cases = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Example Person\r\n{MIT}": "MIT",
        textwrap.indent(
            f"© 2031 Example\n{textwrap.fill(MIT.upper(), 30)}", " * "
        ): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        "// Copyright 2031, Example Ltd.\n// All rights reserved.\n"
        + bsd.replace("copyright holder", "copyright\nowner"): "BSD-3-Clause",
        bsd.replace("1.", "(a)")
        .replace("2.", "  *")
        .replace("3.", "iii)"): "BSD-3-Clause",
        LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        f"{MIT}\nThe Software shall not be sold.": None,
        MIT.replace("without restriction", "with restriction"): None,
    }
    assert column(
        in_order(scan_licenses(documents(spark, cases))), "license_id"
    ) == list(cases.values())


def test_notices_are_found_anywhere_in_a_long_text(spark):
    text = f"Released under the MIT licence\n{generate_text(1, 100_000)}\n\n"
    text += (
        "Licensed under the Apache\nLicense, Version 2.0.\n\nNot released under ISC."
    )
    (row,) = in_order(scan_licenses(documents(spark, [text])))
    assert (row["license_id"], row["licenses"]) == (None, ["Apache-2.0", "MIT"])


def test_handles_nulls_duplicates_and_column_collisions(spark):
    known_licenses = make_df(
        spark,
        [
            ("b", "House licence!"),
            ("a", "house license"),
            ("blank", "..."),
            ("null", None),
            (None, "other"),
        ],
        KNOWN_LICENSE_SCHEMA,
    )
    docs = make_df(
        spark,
        [
            (1, "HOUSE LICENSE"),
            (1, "HOUSE LICENSE"),
            (2, "--"),
            (2, None),
            (3, "other"),
            (None, "house-license"),
        ],
    )
    rows = in_order(scan_licenses(with_colliding_columns(docs), known_licenses))
    assert column(rows, "licenses") == [["a"], ["a"], [], [], [], ["a"]]
    assert column(rows, "canonical_sha256")[1:4] == [
        hashlib.sha256(b"houselicense").hexdigest(),
        None,
        None,
    ]


def test_empty_tables(spark):
    assert in_order(scan_licenses(make_df(spark, []))) == []
    assert column(
        in_order(
            scan_licenses(
                documents(spark, [MIT]), make_df(spark, [], KNOWN_LICENSE_SCHEMA)
            )
        ),
        "licenses",
    ) == [[]]


def test_query_finds_license_notices(spark, medium_data):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    texts = column(in_order(read_table(spark, medium_data, "documents")), "text")
    licenses_per_doc = column(in_order(license_matches(spark, medium_data)), "licenses")
    for license_id, notice in notices.items():
        expected = [notice in text.split("\n") for text in texts]
        assert (
            any(expected)
            and [license_id in licenses for licenses in licenses_per_doc] == expected
        )
