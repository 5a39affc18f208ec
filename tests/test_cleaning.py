"""Tests for value parsing, row cleaning and table profiling. All malformed data is synthetic."""

from datetime import date

import pytest

from platewatch.functions import parsing
from platewatch.operators import cleaning
from platewatch.sources.tables import create_small_table
from tests.support import assert_same_rows, configured, make_table, values

AS_OF = date(2025, 12, 12)
MARCH_5 = date(2024, 3, 5)

PARSER_CASES = {
    parsing.parse_date: {
        "03/05/2024": MARCH_5,
        "3/5/2024": MARCH_5,
        "\xa02024-03-05\t": MARCH_5,
        "2024-03-05T23:59:59.999": MARCH_5,
        "2024-03-05 23:59:59-08:00": MARCH_5,
        "01/01/1900": date(1900, 1, 1),
        "2/29/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["2/29/2023", "13/45/2024", "2024-02-30", "3/5/24", "2024", "2024-03"]
        ),
        **dict.fromkeys(
            ["3/5/2024 x", "2024-03-05 x", "0000-01-01", "today", " ", "", None]
        ),
    },
    parsing.parse_number: {
        "12": 12.0,
        "　-1.5 ": -1.5,
        "+.5": 0.5,
        "1e2": 100.0,
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "12d", "0x1p3", "40,75", "12 pts", "--", ""]
        ),
    },
    parsing.parse_whole_number: {
        "41.0": 41,
        " -7 ": -7,
        "4.1e1": 41,
        "9007199254740993": 9007199254740993,
        "9223372036854775807": 9223372036854775807,
        **dict.fromkeys(["41.5", "9223372036854775808", "1e99", "x", "", None]),
    },
    parsing.parse_integer: {
        "+0041": 41,
        "0" * 30 + "7": 7,
        **dict.fromkeys(["41.0", "4e1", "9" * 25, "٤١", "+", ""]),
    },
    parsing.standard_text: {
        "\tcafé\xa0": "CAFÉ",
        "Straße": "STRASSE",
        "a  b": "A  B",
        **dict.fromkeys(["nan", " None ", "　", "", None]),
    },
    parsing.short_zipcode: {
        "10001-1234": "10001",
        "07030": "07030",
        " 11353": " 1135",
        "123": "123",
        "None": "None",
        **dict.fromkeys(["nan", "NAN", "NONE", None]),
    },
}


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parses_values_strictly(spark, read):
    raw_df = create_small_table(
        spark, [[text] for text in PARSER_CASES[read]], "text string"
    )
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert dict(raw_df.select("text", read("text")).collect()) == PARSER_CASES[read]


@pytest.fixture(scope="module")
def export(spark):
    return make_table(
        spark,
        "export_rows",
        [
            {"row_id": 9, "dba": ""},
            {"row_id": 2, "dba": None},
            {"row_id": 3, "boro": "QUEENS"},
            {"row_id": 4, "inspection_date": "13/45/2024", "boro": "0"},
            {"row_id": 5, "inspection_date": "12/13/2025", "boro": "0"},
            {
                "row_id": 6,
                "inspection_date": "12/12/2025",
                "camis": "x",
                "score": "NaN",
            },
            {"row_id": 7, "boro": None},
            {"row_id": 8, "inspection_date": "01/01/1900"},
        ],
    )


def test_clean_deduplicates_case_sensitively_and_keeps_lowest_row_id(export):
    assert values(cleaning.clean(export, AS_OF), "row_id") == [2, 3, 6, 8]


def test_drops_exact_duplicates_with_or_without_row_id(export):
    raw_df = cleaning.empty_to_null(export)
    assert values(cleaning.drop_exact_duplicates(raw_df), "row_id") == [
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert cleaning.drop_exact_duplicates(raw_df.drop("row_id")).count() == 7


def test_funnel_attributes_dropped_rows_to_first_failed_rule(export):
    funnel_df = cleaning.cleaning_funnel(export, AS_OF)
    assert values(
        funnel_df, "step_name", "rows_removed", "kept_percent", by="step_no"
    ) == [
        ("duplicate", 1, 87.5),
        ("missing_date", 1, 75.0),
        ("future_date", 1, 62.5),
        ("invalid_borough", 1, 50.0),
    ]


def test_skips_rules_for_missing_columns(spark):
    raw_df = create_small_table(
        spark, [(" 14 ", "kept.as is")], "`SCORE` string, `Odd.Header One` string"
    )
    cleaned_df = cleaning.clean(raw_df)
    assert cleaned_df.first().asDict() == {
        "score": 14.0,
        "odd.header_one": "kept.as is",
    }


def test_generated_row_ids_are_independent_of_partitioning(export):
    records_df = cleaning.clean(export, AS_OF).drop("row_id")
    numbered_df = cleaning.with_row_ids(records_df)
    assert values(numbered_df, "row_id") == [1, 2, 3, 4]
    assert_same_rows(numbered_df.drop("row_id"), records_df)
    assert_same_rows(cleaning.with_row_ids(records_df.repartition(3)), numbered_df)
