"""Value cases for the cleaning expressions."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cesta.functions.answers import answer_truth
from cesta.functions.codes import contains_any, sex_code
from cesta.functions.numbers import flexible_decimal, locale_decimal, whole_years


def values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r.out for r in df.select("i", expr("v").alias("out")).orderBy("i").collect()]


def test_locale_numbers(spark):
    got = values(spark, ["1.234,565", "2,675", "-1,005", " 7,5 ", "900.0", None, "NA", "8.4"],
                 lambda c: locale_decimal(c, 15, 2, strict=False))
    assert got == [D("1234.57"), D("2.68"), D("-1.01"), D("7.50"), D("9000.00"), None, None,
                   D("84.00")]


def test_locale_number_errors(spark):
    assert values(spark, ["abc", "1000,00"], lambda c: locale_decimal(c, 5, 2, strict=False)) == [
        None, None]
    with pytest.raises(PySparkException):
        values(spark, ["abc"], lambda c: locale_decimal(c, 5, 2, strict=True))
    with pytest.raises(PySparkException):
        values(spark, ["1000,00"], lambda c: locale_decimal(c, 5, 2, strict=True))


def test_answers(spark):
    true = ["Sim", " s ", "TRUE", "Sempre", "Quase sempre", "quase  sempre", "Raramente",
            "as vezes", "Sim ", " sim"]
    false = ["Não", "Nunca", "Às vezes", "Sim, almoço", "1", "Não sei", " NA"]
    missing = [None, "", "NA", "n/a", "NULL", "<NA>"]
    got = values(spark, true + false + missing, answer_truth)
    assert got == [True] * len(true) + [False] * len(false) + [None] * len(missing)


def test_sex_codes(spark):
    assert values(spark, ["Masculino", "Feminino", "masculino", None, "Masculino ", "F", ""],
                  sex_code) == ["M", "F", "O", "O", "O", "O", "O"]


def test_ages(spark):
    assert values(spark, ["3", "3.9", "-1", None, " 7", "12.0", "abc", "NA"], whole_years) == [
        3, 3, -1, None, 7, 12, None, None]


def test_private_care_keywords(spark):
    got = values(spark, ["Clínica privada", "CONSULTÓRIO PARTICULAR", "Posto", None,
                         "Ｐａｒｔｉｃｕｌａｒ"],
                 contains_any)
    assert got == [True, True, False, False, False]


def test_flexible_income(spark):
    got = values(spark, ["2350.0", "2.350,00", " 2350,00 ", "2350", "1.234.567,8", None],
                 lambda c: flexible_decimal(c))
    assert got == [D("2350.00"), D("2350.00"), D("2350.00"), D("2350.00"), D("1234567.80"), None]
