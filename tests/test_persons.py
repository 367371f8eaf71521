"""Persons behind misspelt, made-up names against a comparison of all pairs."""

import random

from cadastre.operators.load import clean_partners
from cadastre.specs import SOCIOS
from cadastre.tables import DEFAULT_LOAD_TIME

SCHEMA = "cnpj_basico string, cnpj_cpf_socio string, nome_socio_razao_social string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_a_filter_on_cleaned_partners_stays_short(spark):
    raw = spark.createDataFrame([], "snapshot string, source_file string, row_no long, " + ", ".join(f"{c} string" for c in SOCIOS.raw_columns))
    named = clean_partners(raw, "2025-12", DEFAULT_LOAD_TIME).table.where("nome_socio_razao_social <> '' AND cnpj_cpf_socio IS NOT NULL")
    plan = named.select("cnpj_cpf_socio")._jdf.queryExecution().analyzed()
    moved = spark._jsparkSession.sessionState().optimizer().execute(plan).toString()
    assert moved.count("trim(") < 50
