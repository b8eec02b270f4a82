"""Test column expressions against hand-calculated values."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from admart.functions import names
from admart.functions.arithmetic import comparable_ratio, to_money_decimal, safe_divide
from admart.functions.calendar import calendar_attributes, date_key, period_start
from admart.functions.columns import alias_columns
from admart.functions.keys import surrogate_key
from admart.functions.metrics import METRICS, get_required_measures
from admart.operators.star import FACT_METRICS


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("ansi", [True, False])
def test_safe_divide_returns_null_instead_of_raising(evaluate, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    pairs = [(1, 4), (0, 5), (1, 0), (1, -0.0), (1, None), (None, 1)]
    quotients = evaluate(
        *[
            safe_divide(lit(numerator), lit(denominator))
            for numerator, denominator in pairs
        ]
    )
    assert quotients == [0.25, 0.0, None, None, None, None]


def test_equivalent_fractions_are_equal_only_with_comparable_ratio(evaluate):
    fractions = [(lit(Decimal("0.3")), lit(3)), (lit(Decimal("0.1")), lit(1))]
    assert len(set(evaluate(*[safe_divide(*pair) for pair in fractions]))) == 2
    assert set(evaluate(*[comparable_ratio(*pair) for pair in fractions])) == {0.1}


def test_money_decimals_sum_exactly(spark):
    assert spark.range(10).agg(F.sum(to_money_decimal(lit(0.1)))).first()[0] == 1


def test_surrogate_key_hashes_raw_text_and_preserves_null_positions(evaluate):
    null_col, text_col = lit(None), lit("É ")
    keys = evaluate(
        surrogate_key(text_col, null_col),
        surrogate_key(null_col, text_col, lit(date(2024, 2, 3))),
    )
    hash_inputs = ["É -_null_", "_null_-É -2024-02-03"]
    assert keys == [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Adak"])
def test_calendar_attributes(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})

    def get_attributes(date_str):
        date_col = lit(date_str).cast("date")
        return tuple(
            spark.range(1)
            .select(date_key(date_col), *alias_columns(calendar_attributes(date_col)))
            .first()
        )

    assert get_attributes("2024-01-07") == (
        20240107,
        2024,
        1,
        1,
        "Jan",
        1,
        7,
        0,
        "Sun",
        True,
    )
    assert get_attributes("2024-02-03") == (
        20240203,
        2024,
        1,
        2,
        "Feb",
        5,
        3,
        6,
        "Sat",
        True,
    )
    assert get_attributes("2024-12-30") == (
        20241230,
        2024,
        4,
        12,
        "Dec",
        1,
        30,
        1,
        "Mon",
        False,
    )
    assert get_attributes("2021-01-01") == (
        20210101,
        2021,
        1,
        1,
        "Jan",
        53,
        1,
        5,
        "Fri",
        False,
    )
    assert get_attributes(None) == (None,) * 9 + (False,)


def test_period_start_raises_on_unknown_period():
    with pytest.raises(ValueError, match="fortnight"):
        period_start("ad_date", "fortnight")


def test_classify_objective_returns_first_match(evaluate):
    expected = {
        "Brand Search Core": "Awareness",
        "Video RETARGET Push": "Conversion",
        "Creator Collab": "Engagement",
        "Market Research": "Traffic",
        "Vidéo": "Other",
        None: "Other",
    }
    actual = evaluate(*[names.classify_objective(lit(name)) for name in expected])
    assert actual == list(expected.values())


def test_name_normalisation_ignores_case_and_punctuation(evaluate):
    name_col = lit(" Café_SALE -- 2024 🎉 café ")
    actual = evaluate(
        names.normalise_name(name_col),
        names.normalise_name(lit("--")),
        names.tokenize_name(name_col),
    )
    assert actual == ["café sale 2024 café", None, ["café", "sale"]]


def test_fact_table_includes_every_registered_metric():
    assert sorted(FACT_METRICS) == sorted(METRICS)


def test_ratio_metrics_resolve_to_base_measures():
    assert get_required_measures(["cpa", "spend", "cvr"]) == [
        "spend",
        "conversions",
        "clicks",
    ]
    with pytest.raises(ValueError, match="Unknown metric"):
        get_required_measures(["profit"])
