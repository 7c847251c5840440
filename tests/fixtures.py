"""Small hand-made raw inputs (invented data) shared by tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cesta.functions.answers import FOOD_SECURITY_FLAGS

ECONOMY_COLUMNS = [
    "linha", "nome_regiao", "valor_pib", "participacao_regiao_brasil", "impostos_totais",
    "participacao_regiao_impostos", "total_vab", "participacao_agro", "participacao_industria",
    "participacao_servicos",
]
SURVEY_COLUMNS = [
    "nome_regiao", "situacao", "renda_familiar", "tipo_morada", "sexo", "idade",
    "consome_frutas_frequentemente", "consome_alimentos_ultraprocessados",
    "refeicao_escola_creche", "matriculado", "local_mais_frequente",
    *FOOD_SECURITY_FLAGS,
]

# Invented accounts: a country total, three regions, and a repeated region whose first line wins.
WORKED_ECONOMY = [
    "Total;2.000,005;100;200;100;1.800,005;6;22;50",
    "Norte;400,125;20;40;20;360,125;9;27;40",
    "Nordeste;600;30;60;30;540;6,5;18;40,01",
    "Sul;999,88;50;100;50;899,88;7,85;24;53",
    "Sul;1;1;1;1;1;1;1;1",
]

# Invented survey lines; an empty cell is missing.  Columns: region, situation, income, dwelling,
# sex, age, fruit, ultra-processed, school meal, enrolled, place of care, then the first two
# child-hunger flags and the insufficient-food flag; the other nine flags are "Não".
WORKED_SURVEY = [
    "Sul;Urbano;1.000,00;Casa;Masculino;3;Sempre;Não;Sim;Sim;Clínica privada;Sim;Não;Sim",
    "Sul;Urbano;1.000,00;Casa;Feminino;14;Raramente;Sim;Não;Sim;Posto;Não;Não;Não",
    "Sul;Rural;25,00;Casa;Feminino;15;Às vezes;Sim;Sim, almoço;Sim;;Não;Não;Não",
    "Nordeste;Urbano;500,00;Casa;;0;as vezes;;s;Não;CONSULTÓRIO PARTICULAR;Sim;;",
    "Nordeste;Urbano;;Casa;masculino;17;;Não;;;Posto;Não;Não;",
    "Norte;Rural;500,00;Cômodo;Masculino;14;Nunca;Sim;;Sim;Posto;Sim;Sim;Sim",
    "Norte;Urbano;3.000,00;Apartamento;Feminino;18;Sim;Sim;Sim;Sim;Posto;Não;Não;Não",
    "Ilha;Rural;2.000,00;Casa;Feminino;2;Sim;Não;Sim;Sim;Posto;Sim;Não;Sim",
]


def economy_frame(spark: SparkSession, lines: list[str]) -> DataFrame:
    rows = [(i + 2, *line.split(";")) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ", ".join(
        ["linha long"] + [f"{c} string" for c in ECONOMY_COLUMNS[1:]]
    ))


def survey_frame(spark: SparkSession, lines: list[str], delivery: int = 1) -> DataFrame:
    """Survey rows in the raw table's shape; missing trailing cells and the nine extra flags
    default to 'Não'."""
    rows = []
    for i, line in enumerate(lines):
        cells = line.split(";")
        first = cells[:11]
        flags = cells[11:14] + [""] * (3 - len(cells[11:14]))
        # menor_18_sentiu_fome, menor_18_sem_comer, morador_insuficiente given; others "Não"
        values = dict(zip(SURVEY_COLUMNS[:11], first))
        named = dict(zip(["menor_18_sentiu_fome", "menor_18_sem_comer", "morador_insuficiente"], flags))
        for f in FOOD_SECURITY_FLAGS:
            values[f] = named.get(f, "Não")
        rows.append((delivery, i + 2, None, *[values[c] for c in SURVEY_COLUMNS]))
    schema = "entrega_id long, linha int, data_entrevista timestamp, " + ", ".join(
        f"{c} string" for c in SURVEY_COLUMNS
    )
    return spark.createDataFrame(rows, schema)
