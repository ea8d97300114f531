import math
import re
from itertools import product

from pyspark.sql import functions as F

from laurel.functions.cells import parse_number
from laurel.operators.cleaning import clean_with_counts, fill_defaults
from tests.builders import make_df, grade, make_sheet_line, collect_sorted_tuples


def test_parse_number_accepts_only_finite_decimals(spark):
    cells = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.+-e ", repeat=length)
    ]
    cells += ["7d", "7F", "0x1F", "0x1p3", "NaN", "Infinity", "-inf", "1e999"]
    cells += ["7,5", "\t7", "7\n", "７", "8.0E+01", "1e-999"]

    def reference_parse(cell):
        is_decimal = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell
        )
        return float(cell) if is_decimal and math.isfinite(float(cell)) else None

    parsed = spark.createDataFrame(zip(cells), "cell string").select(
        "cell", parse_number(F.col("cell"))
    )
    assert dict(parsed.collect()) == {cell: reference_parse(cell) for cell in cells}


def test_blank_and_invalid_cells_are_defaulted_and_counted(spark):
    raw_row = make_sheet_line(
        1,
        2,
        student_id=None,
        outcome=None,
        term1_avg="abc",
        year="-",
        credit_hours="-40.9",
        final_avg=" 1e3",
    )
    row = clean_with_counts(make_df(spark, "sheet_rows", [raw_row])).first()
    assert (row.student_id, row.outcome, row.term1_avg, row.year) == (0, "", 0.0, 0)
    assert (row.credit_hours, row.final_avg, row.blank_cells, row.junk_cells) == (
        -40,
        1000.0,
        2,
        2,
    )


def test_fill_defaults_treats_nan_as_null(spark):
    filled = fill_defaults(
        make_df(spark, "grades", [grade(1, float("nan"), final_avg=None, outcome=None)])
    )
    assert collect_sorted_tuples(filled, "term1_avg", "final_avg", "outcome") == [
        (0.0, 0.0, "")
    ]
