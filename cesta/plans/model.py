"""Normalise the raw survey and regional accounts into the eleven-table model.

The survey has one line per person and repeats the household's answers on every member's
line; nothing in it identifies a person or a household.  File order (delivery, then line)
carries meaning: a household is a distinct (region, situation, income text, dwelling) tuple
numbered by its first line, and the household's answers are those of that first line.

The work is: number the lines in file order, find each household's first line, number the
households, and join the household id back to the lines.  That keyed frame is written
once and every survey-side table is a projection of it.  Economic tables come from the first
line of each region name in the accounts file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta import schema
from cesta.functions.answers import (DIET_ANSWERS, FOOD_SECURITY_FLAGS, SCHOOL_ANSWERS, answer_truth, pack_truths,
                                     unpack_truths)
from cesta.functions.cells import present
from cesta.functions.codes import sex_code
from cesta.functions.numbers import locale_decimal, whole_years
from cesta.operators.numbering import sequence
from cesta.session import materialize

# Columns whose raw text, compared exactly, identifies a household.
HOUSEHOLD_KEY = ("nome_regiao", "situacao", "renda_familiar", "tipo_morada")

# The answers of a survey line, as typed.
SURVEY_TEXT = (*HOUSEHOLD_KEY, "sexo", "idade", *DIET_ANSWERS, *SCHOOL_ANSWERS, "local_mais_frequente",
               *FOOD_SECURITY_FLAGS)

# Value columns of the accounts file and their stored names and types.
ECONOMIC_VALUES = (
    ("valor_pib", "pib_total", 15),
    ("participacao_regiao_brasil", "participacao_regiao_brasil", 5),
    ("impostos_totais", "impostos_total", 15),
    ("participacao_regiao_impostos", "participacao_regiao_impostos", 5),
    ("total_vab", "total_vab", 15),
    ("participacao_agro", "participacao_agro", 5),
    ("participacao_industria", "participacao_industria", 5),
    ("participacao_servicos", "participacao_servicos", 5),
)

FILE_ORDER = ("entrega_id", "linha")

# Household answers in the person profile, and all answers of a typed line, those first.
PROFILE_FLAGS = ("menor_18_sentiu_fome", "menor_18_sem_comer", "morador_insuficiente")
LINE_TRUTHS = (*PROFILE_FLAGS, *[c for c in FOOD_SECURITY_FLAGS if c not in PROFILE_FLAGS],
               "consome_frutas_frequentemente", "consome_alimentos_ultraprocessados", "frequenta_escola_creche",
               "matriculado")
_FLAG_BITS = 2 * len(PROFILE_FLAGS)


def household_key_columns(df: DataFrame, key: Sequence[str] = HOUSEHOLD_KEY) -> DataFrame:
    """Replace missing cells of the key columns by null, so all missing cells compare equal."""
    return df.withColumns({c: present(c) for c in key})


def number_lines(survey: DataFrame, start: int = 0) -> DataFrame:
    """Every survey line with ``row_ord`` = start+1.. in file order (delivery, then line).

    Exact repeats of a line take consecutive numbers among themselves.
    """
    return sequence(survey, list(FILE_ORDER), "row_ord", start=start)


def assign_households(
    numbered: DataFrame, key: Sequence[str] = HOUSEHOLD_KEY, start: int = 0,
    ranges: int | None = None, answers: str | None = None,
) -> DataFrame:
    """Add ``id_familia`` (households numbered by first line) and ``primeira`` to numbered lines.

    ``answers`` names packed answers of the lines; the first line's ``PROFILE_FLAGS`` among them are then
    added to every line of the household as ``first_flags``, packed likewise.

    The key columns must already hold null for missing cells.  Grouping is partial on the map
    side, so a household that holds a large share of the lines still reduces to one row before
    the shuffle; the join back is a sort-merge join that adaptive execution splits when one
    household key is skewed.
    """
    # A line's number with its flags in the lowest bits: the least one is the first line's, with its flags.
    flags = F.lit(0) if answers is None else F.col(answers).bitwiseAND(F.lit((1 << _FLAG_BITS) - 1))
    firsts = numbered.groupBy(*key).agg(
        F.min(F.shiftleft("row_ord", _FLAG_BITS).bitwiseOR(flags)).alias("first"))
    households = sequence(firsts, ["first"], "id_familia", start=start, ranges=ranges)
    hh = households.select(
        *[F.col(c).alias(f"__hh_{c}") for c in key], "id_familia",
        F.shiftright("first", _FLAG_BITS).alias("first_ord"),
        *([] if answers is None else [F.col("first").bitwiseAND(F.lit((1 << _FLAG_BITS) - 1)).alias("first_flags")]))
    cond = [numbered[c].eqNullSafe(hh[f"__hh_{c}"]) for c in key]
    return (
        numbered.join(hh, cond, "inner")
        .drop(*[f"__hh_{c}" for c in key])
        .withColumn("primeira", F.col("row_ord") == F.col("first_ord"))
        .drop("first_ord")
    )


def first_lines_by_name(economy: DataFrame) -> DataFrame:
    """Each region name's first accounts line by ``linha``; later lines of a name are ignored."""
    firsts = economy.groupBy("nome_regiao").agg(F.min("linha").alias("__first"))
    return economy.join(
        firsts,
        (economy["nome_regiao"] == firsts["nome_regiao"]) & (economy["linha"] == firsts["__first"]),
        "left_semi",
    )


def region_dimension(economy: DataFrame, survey: DataFrame) -> DataFrame:
    """``regiao``: accounts names first (by first line), then survey names by first appearance.

    Names are compared as exact text.  ``survey`` needs nome_regiao, entrega_id and linha.
    """
    econ = economy.groupBy("nome_regiao").agg(
        F.min(F.struct(F.lit(0).alias("src"), F.col("linha").cast("long").alias("a"),
                       F.lit(0).cast("long").alias("b"))).alias("o")
    )
    surv = survey.groupBy("nome_regiao").agg(
        F.min(F.struct(F.lit(1).alias("src"), F.col("entrega_id").cast("long").alias("a"),
                       F.col("linha").cast("long").alias("b"))).alias("o")
    )
    firsts = econ.unionByName(surv).groupBy("nome_regiao").agg(F.min("o").alias("o"))
    ordered = firsts.select("nome_regiao", "o.src", "o.a", "o.b")
    return sequence(ordered, ["src", "a", "b"], "id_regiao").select("id_regiao", "nome_regiao")


def economic_tables(economy: DataFrame, regiao: DataFrame, strict: bool = True) -> DataFrame:
    """Typed accounts keyed to regions and indicators: one row per distinct region name.

    ``id_indicador`` numbers the names by their first line.  Numbers are read by the locale
    rule (every '.' deleted, ',' as decimal mark, half away from zero to two places); with
    ``strict`` a value that does not fit its type fails the job.
    """
    firsts = first_lines_by_name(economy)
    typed = firsts.select(
        "nome_regiao",
        "linha",
        *[
            locale_decimal(raw, precision, 2, strict=strict).alias(name)
            for raw, name, precision in ECONOMIC_VALUES
        ],
    )
    numbered = sequence(typed, ["linha"], "id_indicador")
    return numbered.join(regiao, "nome_regiao").select(
        "id_indicador",
        "id_regiao",
        "nome_regiao",
        *[name for _, name, _ in ECONOMIC_VALUES],
    )


# The person profile: one wide row per person, the shared base of the reports.
PROFILE = "perfil_pessoa"
PROFILE_COLUMNS = (
    "id_pessoa", "id_familia", "id_regiao", "nome_regiao", "sexo", "idade", "renda_familiar",
    "situacao", "consome_frutas_frequentemente", "consome_alimentos_ultraprocessados",
    "frequenta_escola_creche", "local_mais_frequente", "menor_18_sentiu_fome",
    "menor_18_sem_comer", "morador_insuficiente",
)


@dataclass
class Model:
    """The eleven model tables plus the keyed survey they were projected from."""

    tables: dict[str, DataFrame]
    keyed: DataFrame | None = None
    economy: DataFrame | None = None
    extras: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def profile(self) -> DataFrame:
        """The stored person profile when the model has one, else joined from the tables."""
        stored = self.extras.get(PROFILE)
        return stored if stored is not None else person_profile(self)

    def register(self, prefix: str = "") -> None:
        """Expose every table as a temporary view, for SQL reports."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(prefix + name)


def typed_lines(survey: DataFrame) -> DataFrame:
    """Per-line cleaning, done in the scan's own projection so later shuffles move compact rows.

    Keeps file position, the household key (missing cells as null), the texts stored as typed
    (school meal, place of care) and the raw age text; answers become booleans, sex its code
    and age whole years.
    """
    return survey.select(
        "entrega_id",
        "linha",
        *[present(c).alias(c) for c in HOUSEHOLD_KEY],
        "idade",
        whole_years("idade").alias("idade_anos"),
        sex_code("sexo").alias("sexo"),
        answer_truth("consome_frutas_frequentemente").alias("consome_frutas_frequentemente"),
        answer_truth("consome_alimentos_ultraprocessados").alias(
            "consome_alimentos_ultraprocessados"
        ),
        present("refeicao_escola_creche").alias("refeicao_escola_creche"),
        answer_truth("refeicao_escola_creche").alias("frequenta_escola_creche"),
        answer_truth("matriculado").alias("matriculado"),
        present("local_mais_frequente").alias("local_mais_frequente"),
        *[answer_truth(c).alias(c) for c in FOOD_SECURITY_FLAGS],
    )


def person_profile(model: "Model") -> DataFrame:
    """One wide row per person joined from the model tables (household answers included)."""
    households = (
        model["familia"]
        .select("id_familia", "id_regiao", "renda_familiar", "situacao")
        .join(
            model["seguranca_alimentar"].select(
                "id_familia", "menor_18_sentiu_fome", "menor_18_sem_comer", "morador_insuficiente"
            ),
            "id_familia",
        )
        .join(model["regiao"], "id_regiao")
    )
    return (
        model["pessoa"]
        .join(model["alimentacao"].drop("refeicao_escola_creche",
                                        "dificuldade_acesso_alimento_saudavel"), "id_pessoa")
        .join(model["escolaridade"].drop("matriculado"), "id_pessoa")
        .join(model["acesso_saude"], "id_pessoa")
        .join(households, "id_familia")
        .select(*PROFILE_COLUMNS)
    )


def people_and_surroundings(model: "Model") -> DataFrame:
    """One row per person with answers of their own, of their household, and their region's economy.

    People of regions without an economic row have nulls there.
    """
    households = model["familia"].select("id_familia", "id_regiao", "renda_familiar").join(
        model["seguranca_alimentar"].select("id_familia", "morador_insuficiente"), "id_familia")
    economy = model["pib"].select("id_indicador", "id_regiao", "pib_total").join(
        model["valor_adicionado_bruto"].select("id_indicador", "participacao_agro"), "id_indicador")
    return (
        model["pessoa"]
        .join(model["alimentacao"].select("id_pessoa", "consome_frutas_frequentemente"), "id_pessoa")
        .join(model["escolaridade"].select("id_pessoa", "matriculado"), "id_pessoa")
        .join(model["acesso_saude"], "id_pessoa")
        .join(households, "id_familia")
        .join(economy.drop("id_indicador"), "id_regiao", "left")
        .select("id_pessoa", "id_familia", "id_regiao", "sexo", "idade", "renda_familiar",
                "consome_frutas_frequentemente", "matriculado", "local_mais_frequente",
                "morador_insuficiente", "pib_total", "participacao_agro")
    )


def profile_from_keyed(keyed: DataFrame, regiao: DataFrame, strict: bool = True) -> DataFrame:
    """The person profile straight from the keyed lines: each line already carries the person's answers,
    household key and, from ``key_survey``, the household's first-line answers.  Lines keyed otherwise get
    those by a join on id_familia.  The region dimension is small."""
    if "first_flags" not in keyed.columns:
        first = keyed.filter("primeira").select("id_familia", pack_truths(PROFILE_FLAGS).alias("first_flags"))
        keyed = keyed.join(first, "id_familia")
    return (
        keyed
        .join(regiao, "nome_regiao")
        .select(
            "id_pessoa",
            "id_familia",
            "id_regiao",
            "nome_regiao",
            "sexo",
            F.col("idade_anos").alias("idade"),
            locale_decimal("renda_familiar", 10, 2, strict=strict).alias("renda_familiar"),
            "situacao",
            "consome_frutas_frequentemente",
            "consome_alimentos_ultraprocessados",
            "frequenta_escola_creche",
            "local_mais_frequente",
            *[flag.alias(c) for c, flag in unpack_truths("first_flags", PROFILE_FLAGS).items()],
        )
    )


def survey_tables(keyed: DataFrame, regiao: DataFrame, strict: bool = True) -> dict[str, DataFrame]:
    """The seven survey-side tables from keyed typed lines (id_pessoa, id_familia, primeira)."""
    households = keyed.filter("primeira")
    familia = households.join(regiao, "nome_regiao").select(
        "id_familia",
        "id_regiao",
        "situacao",
        locale_decimal("renda_familiar", 10, 2, strict=strict).alias("renda_familiar"),
        F.col("tipo_morada").alias("tipo_moradia"),
    )
    tables = {
        "familia": familia,
        "pessoa": keyed.select(
            "id_pessoa", "id_familia", "sexo", F.col("idade_anos").alias("idade")
        ),
        "alimentacao": keyed,
        "escolaridade": keyed,
        "acesso_saude": keyed,
        "seguranca_alimentar": households,
    }
    return {name: schema.conform(df, name) for name, df in tables.items()}


def economic_model_tables(econ: DataFrame) -> dict[str, DataFrame]:
    """indicador_economico, pib, impostos and valor_adicionado_bruto from the keyed accounts."""
    return {
        "indicador_economico": schema.conform(econ, "indicador_economico"),
        "pib": schema.conform(econ, "pib"),
        "impostos": schema.conform(econ, "impostos"),
        "valor_adicionado_bruto": schema.conform(econ, "valor_adicionado_bruto"),
    }


def key_survey(
    survey: DataFrame,
    person_start: int = 0,
    household_start: int = 0,
    order: Sequence[str] = FILE_ORDER,
    key: Sequence[str] = HOUSEHOLD_KEY,
    ranges: int | None = None,
) -> DataFrame:
    """Typed survey lines with id_pessoa, id_familia and primeira, written once for reuse.

    ``order`` is the file order of the lines and ``key`` the household key; appends number
    each delivery on its own by putting the delivery in both.  ``ranges`` is the number of
    partitions to number the lines in; by default that of shuffles.
    """
    typed = typed_lines(survey)
    extra = [c for c in order if c not in typed.columns]
    if extra:
        typed = typed.join(survey.select("entrega_id", *extra).distinct(), "entrega_id")
    # Range partitioning first samples its input, then shuffles it: write the typed lines so
    # the per-line cleaning runs once, not once per pass.
    packed = typed.withColumn("answers", pack_truths(LINE_TRUTHS)).drop(*LINE_TRUTHS)
    numbered = sequence(materialize(packed, "typed-lines", "zstd"), list(order), "row_ord", ranges=ranges)
    keyed = assign_households(numbered, key=key, start=household_start, ranges=ranges, answers="answers")
    ids = {"id_pessoa": F.col("row_ord") + F.lit(person_start)}
    return materialize(
        keyed.withColumns(ids | unpack_truths("answers", LINE_TRUTHS)).drop("answers"), "keyed-survey", "zstd"
    )


def build_model(survey: DataFrame, economy: DataFrame, strict: bool = True) -> Model:
    """All eleven tables over every survey line (repeats and re-deliveries included).

    The raw survey is scanned once, by the numbering step, which spreads it over range
    partitions; regions and every later step read the written keyed lines instead.
    """
    return model_from_keyed(key_survey(survey), economy, strict=strict)


def model_from_keyed(keyed: DataFrame, economy: DataFrame, strict: bool = True) -> Model:
    """All eleven tables and the person profile from typed lines with person and household ids."""
    regiao = materialize(region_dimension(economy, keyed), "regiao")
    econ = materialize(economic_tables(economy, regiao, strict=strict), "economy")
    tables: dict[str, DataFrame] = {"regiao": schema.conform(regiao, "regiao")}
    tables.update(economic_model_tables(econ))
    tables.update(survey_tables(keyed, regiao, strict=strict))
    ordered = {name: tables[name] for name in schema.TABLES}
    profile = profile_from_keyed(keyed, regiao, strict=strict)
    return Model(tables=ordered, keyed=keyed, economy=econ, extras={PROFILE: profile})
