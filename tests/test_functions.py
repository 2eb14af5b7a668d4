"""Tests for column expressions and DataFrame shaping, using hand-picked values."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.columns import EAN, RETAILER_ID
from shelfwise.functions import dates, ids, money, names, pack_sizes, text
from shelfwise.operators import shaping
from shelfwise.plans.literals import literal_table
from tests.support.results import collect_rows


@pytest.fixture
def assert_maps(spark):
    """Assert that an expression over the ``value`` column maps each dictionary key to its expected value."""

    def check(expression, expected: dict, value_type: str = "string"):
        input_df = literal_table(
            spark, [(value,) for value in expected], f"value {value_type}"
        )
        assert (
            dict(
                collect_rows(
                    input_df.repartition(1).select("value", expression.alias("result"))
                )
            )
            == expected
        )

    return check


def test_clean_id_strips_only_one_float_suffix(assert_maps):
    changed = {
        "1.0": "1",
        "123.0": "123",
        "1.0.0": "1.0",
        ".0": "",
        "nan": None,
        "nan.0": None,
    }
    unchanged = ["10", "007", "1.00", " 1.0 ", "1.0\n", "NaN", "", None]
    assert_maps(ids.clean_id("value"), changed | {value: value for value in unchanged})


def test_clean_ids_casts_numeric_ids_to_plain_strings(spark):
    rows = [
        (7790580005155.0, 47, "5.0"),
        (float("nan"), None, "nan"),
        (0.0, 0, None),
        (1.5, -1, ""),
    ]
    df = literal_table(spark, rows, f"{EAN} double, {RETAILER_ID} int, other string")
    expected = [
        ("7790580005155", "47", "5.0"),
        (None, None, "nan"),
        ("0", "0", None),
        ("1.5", "-1", ""),
    ]
    assert collect_rows(ids.clean_ids(df)) == expected


def test_clean_ids_is_noop_without_id_columns(spark):
    assert collect_rows(
        ids.clean_ids(literal_table(spark, [("1.0",)], "other string"))
    ) == [("1.0",)]


def test_barcode_classification(assert_maps):
    valid = dict.fromkeys(
        ["96385074", "036000291452", "2000000000015", "02000000000015"], "valid"
    )
    malformed = dict.fromkeys(
        ["", "0", "963850741", "96385074 ", "96385074\n", "9638507x"], "malformed"
    )
    expected = valid | malformed | {"96385075": "bad_check_digit", None: "missing"}
    assert_maps(ids.classify_barcode(F.col("value")), expected)


def test_prices_are_parsed_strictly_and_rounded_half_up(assert_maps):
    valid = {
        " 12.5 ": "12.5",
        "+.5": "0.5",
        "7.": "7",
        "-1.00005": "-1.0001",
        "1.5E3": "1500",
        "5e-0000001": "0.5",
    }
    valid |= {"1e-99999999": "0", "1e-9999": "0", "0.0e99": "0"}
    invalid = [
        "12,5",
        "$ 1450",
        "",
        ".",
        "1e",
        "\t4",
        "٤",
        "Infinity",
        "1e14",
        "1e99999999",
        ".e1",
        None,
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(money.parse_price("value"), expected)


def test_totals_are_rounded_half_up(assert_maps):
    expected = {"0.005": "0.01", "0.015": "0.02", "0.0049": "0", "135.005": "135.01"}
    amounts = {
        Decimal(amount): Decimal(rounded) for amount, rounded in expected.items()
    }
    assert_maps(money.round_money(F.col("value")), amounts, "decimal(18,4)")


def test_archive_name_is_derived_from_weekday(assert_maps):
    weekdays = [
        "lunes",
        "martes",
        "miercoles",
        "jueves",
        "viernes",
        "sabado",
        "domingo",
        "lunes",
    ]
    expected = {
        date(2025, 3, 31) + timedelta(days): f"precios_{name}.zip"
        for days, name in enumerate(weekdays)
    }
    assert_maps(dates.archive_name(F.col("value"), "precios_"), expected, "date")


def test_dates_are_extracted_in_utc(assert_maps):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    assert_maps(
        dates.utc_date(F.col("value")),
        {ts: ts.date() for ts in timestamps},
        "timestamp",
    )


def test_roles_are_matched_on_basename(assert_maps):
    roles = F.array_compact(
        F.array(
            *[
                F.when(names.has_role(F.col("value"), role), role)
                for role in names.ROLES
            ]
        )
    )
    expected = {
        "COMERCIO.CSV": ["retailer"],
        "comercio_sucursales.csv": ["stores"],
        "comercio-1/Productos.txt": ["prices"],
        "productos_del_comercio": ["retailer", "prices"],
        "comercio-1/": [],
        "producto.csv": [],
    }
    assert_maps(roles, expected)


def test_tokenization_lowercases_and_strips_accents_and_punctuation(assert_maps):
    expected = {
        "CAFÉ  Molido,250g": ["cafe", "molido", "250g"],
        "cafe\N{COMBINING ACUTE ACCENT}s ñu_2": ["cafes", "nu", "2"],
        " % ": [],
        None: None,
    }
    assert_maps(text.words(F.col("value")), expected)


def test_char_ngrams_overlap_and_count_code_points(assert_maps):
    emoji = "\N{SHOPPING TROLLEY}"
    expected = {"ababa": ["ab", "ba"], f"{emoji}\na": [f"{emoji}\n", "\na"], "a": []}
    assert_maps(text.char_ngrams(F.col("value"), 2), expected)


def test_parses_last_pack_size(assert_maps):
    sizes = {
        "400 GR": ("kg", 0.4),
        "2,25lt": ("l", 2.25),
        "1 l x 6 UN.": ("un", 6.0),
        "(500cc)": ("l", 0.5),
    }
    expected = {
        raw: {"measure": measure, "quantity": quantity}
        for raw, (measure, quantity) in sizes.items()
    }
    unparseable = dict.fromkeys(
        ["12x500g", "1.5.5 kg", "5 kilos", "1 kg 0 g", "", None]
    )
    assert_maps(
        pack_sizes.parse_size(pack_sizes.extract_last_size(F.col("value"))),
        expected | unparseable,
    )


def test_normalizes_headers_and_rejects_collisions(spark):
    df = spark.range(1).selectExpr("id", "id")
    assert shaping.normalize_headers(df.toDF(" ID_Comercio\t", "a.b")).columns == [
        "id_comercio",
        "a.b",
    ]
    with pytest.raises(ValueError, match="id_comercio"):
        shaping.normalize_headers(df.toDF("ID_COMERCIO", "id_comercio "))


def test_dataframes_are_conformed_and_unioned_by_name(spark):
    left_df = literal_table(spark, [("x", 1)] * 2, "a string, b int")
    right_df = literal_table(spark, [(2, "y")], "b int, c string")
    assert collect_rows(shaping.conform(right_df, "a string, b string")) == [
        (None, "2")
    ]
    assert collect_rows(shaping.stack([left_df, right_df])) == [
        ("x", 1, None),
        ("x", 1, None),
        (None, 2, "y"),
    ]
