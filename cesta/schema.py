"""The eleven-table survey and economy model: column types, keys and constraints as data.

    regiao -1:N- familia -1:N- pessoa -1:1- {acesso_saude, escolaridade, alimentacao}
      |             `-1:1- seguranca_alimentar
      `-1:N- indicador_economico - {pib, impostos, valor_adicionado_bruto}

Table and column names are Portuguese because they are the names the survey's users work
with; code around them is English.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cesta.functions.answers import FOOD_SECURITY_FLAGS

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
INCOME = T.DecimalType(10, 2)
TOTAL = T.DecimalType(15, 2)
SHARE = T.DecimalType(5, 2)

COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "regiao": [("id_regiao", LONG), ("nome_regiao", STR)],
    "indicador_economico": [("id_indicador", LONG), ("id_regiao", LONG)],
    "pib": [
        ("id_regiao", LONG),
        ("id_indicador", LONG),
        ("pib_total", TOTAL),
        ("participacao_regiao_brasil", SHARE),
    ],
    "impostos": [
        ("id_regiao", LONG),
        ("id_indicador", LONG),
        ("impostos_total", TOTAL),
        ("participacao_regiao_impostos", SHARE),
    ],
    "valor_adicionado_bruto": [
        ("id_indicador", LONG),
        ("total_vab", TOTAL),
        ("participacao_agro", SHARE),
        ("participacao_industria", SHARE),
        ("participacao_servicos", SHARE),
    ],
    "familia": [
        ("id_familia", LONG),
        ("id_regiao", LONG),
        ("situacao", STR),
        ("renda_familiar", INCOME),
        ("tipo_moradia", STR),
        ("acesso_internet", BOOL),
    ],
    "pessoa": [("id_pessoa", LONG), ("id_familia", LONG), ("sexo", STR), ("idade", INT)],
    "alimentacao": [
        ("id_pessoa", LONG),
        ("consome_frutas_frequentemente", BOOL),
        ("consome_alimentos_ultraprocessados", BOOL),
        ("refeicao_escola_creche", STR),
        ("dificuldade_acesso_alimento_saudavel", BOOL),
    ],
    "escolaridade": [
        ("id_pessoa", LONG),
        ("frequenta_escola_creche", BOOL),
        ("matriculado", BOOL),
    ],
    "acesso_saude": [("id_pessoa", LONG), ("local_mais_frequente", STR)],
    "seguranca_alimentar": [("id_familia", LONG)] + [(f, BOOL) for f in FOOD_SECURITY_FLAGS],
}

# Load order: parents before children.
TABLES = tuple(COLUMNS)

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "regiao": ("id_regiao",),
    "familia": ("id_familia",),
    "pessoa": ("id_pessoa",),
    "acesso_saude": ("id_pessoa",),
    "escolaridade": ("id_pessoa",),
    "alimentacao": ("id_pessoa",),
    "seguranca_alimentar": ("id_familia",),
    "indicador_economico": ("id_indicador",),
    "valor_adicionado_bruto": ("id_indicador",),
    "impostos": ("id_regiao", "id_indicador"),
    "pib": ("id_regiao", "id_indicador"),
}

# Columns numbered from 1 on, by the table that holds each number once.
NUMBERED = {"regiao": "id_regiao", "familia": "id_familia", "pessoa": "id_pessoa", "indicador_economico": "id_indicador"}

# (child table, column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("familia", "id_regiao", "regiao", "id_regiao"),
    ("indicador_economico", "id_regiao", "regiao", "id_regiao"),
    ("impostos", "id_regiao", "regiao", "id_regiao"),
    ("pib", "id_regiao", "regiao", "id_regiao"),
    ("pessoa", "id_familia", "familia", "id_familia"),
    ("seguranca_alimentar", "id_familia", "familia", "id_familia"),
    ("acesso_saude", "id_pessoa", "pessoa", "id_pessoa"),
    ("escolaridade", "id_pessoa", "pessoa", "id_pessoa"),
    ("alimentacao", "id_pessoa", "pessoa", "id_pessoa"),
    ("impostos", "id_indicador", "indicador_economico", "id_indicador"),
    ("pib", "id_indicador", "indicador_economico", "id_indicador"),
    ("valor_adicionado_bruto", "id_indicador", "indicador_economico", "id_indicador"),
)

# Columns declared NOT NULL besides the primary-key columns.
REQUIRED: tuple[tuple[str, str], ...] = (
    ("regiao", "nome_regiao"),
    ("familia", "id_regiao"),
    ("pessoa", "id_familia"),
    ("pessoa", "sexo"),
    ("indicador_economico", "id_regiao"),
    ("impostos", "id_regiao"),
    ("impostos", "id_indicador"),
    ("pib", "id_regiao"),
    ("pib", "id_indicador"),
)

SEX_DOMAIN = ("M", "F", "O")

# Stored text lengths (characters).
TEXT_LIMIT = 100


def required_columns() -> list[tuple[str, str]]:
    """Every NOT NULL column: declared ones plus every primary-key part, without repeats."""
    seen: list[tuple[str, str]] = []
    for table, cols in PRIMARY_KEYS.items():
        for c in cols:
            if (table, c) not in seen:
                seen.append((table, c))
    for pair in REQUIRED:
        if pair not in seen:
            seen.append(pair)
    return seen


def schema_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in COLUMNS[table]])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns in order with their stored types; absent columns become null."""
    cols = []
    for name, dtype in COLUMNS[table]:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)
