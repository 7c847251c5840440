"""The survey's five reports and the measures derived from them, over the eleven-table model.

Each report answers one association question between a region's economy (through its
indicator's value-added, GDP and tax rows) and a welfare measure of its people.  People are read
from the person profile the load writes (one wide row per person with the household's
answers and region), so reports aggregate a single table without person-level joins;
region-level results are then joined to the region's economic profile.

Rules that define the results:
* rates divide by all people or children counted, so non-answers stay in the denominator, and
  a group where every answer is null gets a null count and rate;
* a household counts as hungry only when both child-hunger flags are non-null and one is true;
* income quartiles split all households, children or not, ordered by income (nulls last) and
  household id, into equal-count tiles;
* sorts state their null order (descending sorts put nulls first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cesta.functions.answers import FOOD_SECURITY_FLAGS
from cesta.functions.codes import PRIVATE_CARE_KEYWORDS, contains_any
from cesta.functions.measures import percentage, rescale_round
from cesta.operators.numbering import ntile
from cesta.plans.model import PROFILE_COLUMNS, Model


def economy_profile(model: Model) -> DataFrame:
    """Each indicator's region with its GDP, tax and value-added rows (region_economic_profile)."""
    ind = model["indicador_economico"]
    vab = model["valor_adicionado_bruto"]
    pib = model["pib"].drop("id_regiao")
    imp = model["impostos"].drop("id_regiao")
    return (
        ind.join(pib, "id_indicador")
        .join(imp, "id_indicador")
        .join(vab, "id_indicador")
        .join(model["regiao"], "id_regiao")
        .select(
            "id_regiao",
            "nome_regiao",
            "id_indicador",
            "pib_total",
            "participacao_regiao_brasil",
            "impostos_total",
            "participacao_regiao_impostos",
            "total_vab",
            "participacao_agro",
            "participacao_industria",
            "participacao_servicos",
        )
    )


def _value_added(model: Model, columns: Sequence[str]) -> DataFrame:
    return (
        model["indicador_economico"]
        .join(model["valor_adicionado_bruto"], "id_indicador")
        .select("id_regiao", *columns)
    )


def household_child_hunger(model: Model, min_age: int = 0, max_age: int = 14) -> DataFrame:
    """Per household with children, its region, child count and child-hunger score (0-2 or null)."""
    score = F.col("menor_18_sentiu_fome").cast("int") + F.col("menor_18_sem_comer").cast("int")
    return (
        model.profile()
        .filter(F.col("idade").between(min_age, max_age))
        .groupBy("id_regiao", "id_familia")
        .agg(
            F.count(F.lit(1)).alias("total_criancas"),
            F.max(score).alias("inseguranca_infantil_flag"),
        )
    )


def child_hunger_by_region(model: Model, min_age: int = 0, max_age: int = 14) -> DataFrame:
    hh = household_child_hunger(model, min_age, max_age)
    return hh.groupBy("id_regiao").agg(
        F.sum("total_criancas").alias("total_criancas"),
        F.sum(
            F.when(F.col("inseguranca_infantil_flag") > 0, F.col("total_criancas")).otherwise(0)
        ).alias("criancas_com_fome"),
    )


def agriculture_child_hunger(model: Model, min_age: int = 0, max_age: int = 14) -> DataFrame:
    """Share of children (min_age..max_age) in hungry households per region, beside agriculture."""
    per_region = child_hunger_by_region(model, min_age, max_age)
    return (
        _value_added(model, ["participacao_agro"])
        .join(per_region, "id_regiao")
        .join(model["regiao"], "id_regiao")
        .select(
            "id_regiao",
            "nome_regiao",
            "participacao_agro",
            percentage("criancas_com_fome", "total_criancas", None)
            .cast("double")
            .alias("proporcao_criancas_com_fome"),
        )
        .orderBy(F.col("participacao_agro").desc_nulls_first(), "id_regiao")
    )


def people_food_access_by_region(model: Model) -> DataFrame:
    """Per region: people, and people whose household reports insufficient food (null if no answer)."""
    return model.profile().groupBy("id_regiao").agg(
        F.count(F.lit(1)).alias("total_pessoas"),
        F.sum(F.col("morador_insuficiente").cast("long")).alias("pessoas_dif_acesso"),
    )


def services_food_access(model: Model, services_above: float = 40) -> DataFrame:
    """For regions whose services share exceeds the threshold, the share of people lacking food."""
    services = _value_added(model, ["participacao_servicos"]).filter(
        F.col("participacao_servicos") > F.lit(services_above)
    )
    return (
        services.join(people_food_access_by_region(model), "id_regiao")
        .join(model["regiao"], "id_regiao")
        .select(
            "nome_regiao",
            "participacao_servicos",
            percentage("pessoas_dif_acesso", "total_pessoas", 2)
            .cast("decimal(5,2)")
            .alias("pct_dificuldade_acesso"),
        )
        .orderBy(F.col("pct_dificuldade_acesso").desc_nulls_first(), "nome_regiao")
    )


def private_care_by_region(
    model: Model, keywords: Sequence[str] = PRIVATE_CARE_KEYWORDS
) -> DataFrame:
    """Per region: people, and people whose usual place of care contains a keyword."""
    return model.profile().groupBy("id_regiao").agg(
        F.sum(F.when(contains_any("local_mais_frequente", keywords), 1).otherwise(0)).alias(
            "qtde_particular"
        ),
        F.count(F.lit(1)).alias("total_pessoas"),
    )


def private_care_economy(
    model: Model, keywords: Sequence[str] = PRIVATE_CARE_KEYWORDS
) -> DataFrame:
    """Per region, people who usually seek private care and their share, beside the economy."""
    economy = economy_profile(model).select(
        "id_regiao",
        "participacao_servicos",
        "participacao_industria",
        "pib_total",
        "impostos_total",
    )
    return (
        private_care_by_region(model, keywords)
        .join(economy, "id_regiao")
        .join(model["regiao"], "id_regiao")
        .select(
            "id_regiao",
            "nome_regiao",
            "qtde_particular",
            "total_pessoas",
            percentage("qtde_particular", "total_pessoas", 2)
            .cast("decimal(5,2)")
            .alias("pct_particular"),
            "participacao_servicos",
            "participacao_industria",
            "pib_total",
            "impostos_total",
        )
        .orderBy(F.col("pct_particular").desc_nulls_first(), "id_regiao")
    )


def household_income_quartiles(familia: DataFrame, tiles: int = 4) -> DataFrame:
    """Every household's income tile over the whole household table (nulls last, ties by id)."""
    return ntile(
        familia.select("id_familia", "renda_familiar"),
        [F.col("renda_familiar").asc_nulls_last(), F.col("id_familia").asc()],
        "quartil",
        tiles,
    ).select("id_familia", "renda_familiar", "quartil")


def income_quartile_diet(
    model: Model, tiles: int = 4, age_below: int = 18, income_divisor: int = 10,
    by_region: bool = False,
) -> DataFrame:
    """Per income quartile, children eating fruit often and ultra-processed food.

    ``income_divisor`` scales the income range shown (the stored incomes of the survey read
    '2350.0' as 23500.00, so the published report divides by 10).
    """
    quartiles = household_income_quartiles(model["familia"], tiles)
    kids = model.profile().filter(F.col("idade") < age_below)
    per_hh = kids.groupBy("id_familia", "id_regiao").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("consome_frutas_frequentemente").cast("long")).alias("frutas"),
        F.sum(F.col("consome_alimentos_ultraprocessados").cast("long")).alias("ultra"),
    )
    groups = ["id_regiao", "quartil"] if by_region else ["quartil"]
    agg = per_hh.join(quartiles, "id_familia").groupBy(*groups).agg(
        F.min("renda_familiar").alias("min_r"),
        F.max("renda_familiar").alias("max_r"),
        F.sum("n").alias("total_criancas"),
        F.sum("frutas").alias("qtd_criancas_frutas"),
        F.sum("ultra").alias("qtd_criancas_ultra"),
    )
    range_cols = (
        []
        if by_region
        else [
            rescale_round("min_r", income_divisor, 0).cast("decimal(10,0)").alias("min_renda"),
            rescale_round("max_r", income_divisor, 0).cast("decimal(10,0)").alias("max_renda"),
        ]
    )
    return agg.select(
        *groups,
        *range_cols,
        "total_criancas",
        "qtd_criancas_frutas",
        "qtd_criancas_ultra",
        percentage("qtd_criancas_frutas", "total_criancas", 1)
        .cast("decimal(4,1)")
        .alias("pct_frutas"),
        percentage("qtd_criancas_ultra", "total_criancas", 1)
        .cast("decimal(4,1)")
        .alias("pct_ultraprocessados"),
    ).orderBy(*groups)


def enrollment_by_region(
    model: Model, age_below: int = 18, flag: str = "frequenta_escola_creche"
) -> DataFrame:
    if flag in PROFILE_COLUMNS:
        kids = model.profile().filter(F.col("idade") < age_below).select("id_regiao", flag)
    else:
        kids = (
            model["pessoa"]
            .filter(F.col("idade") < age_below)
            .select("id_pessoa", "id_familia")
            .join(model["escolaridade"].select("id_pessoa", flag), "id_pessoa")
            .join(model["familia"].select("id_familia", "id_regiao"), "id_familia")
        )
    return kids.groupBy("id_regiao").agg(
        F.count(F.lit(1)).alias("total_criancas"),
        F.sum(F.col(flag).cast("long")).alias("criancas_matriculadas"),
    )


def industry_enrollment(
    model: Model, age_below: int = 18, flag: str = "frequenta_escola_creche"
) -> DataFrame:
    """Per region, children attending school or day care and their share, beside industry."""
    return (
        _value_added(model, ["participacao_industria"])
        .join(enrollment_by_region(model, age_below, flag), "id_regiao")
        .join(model["regiao"], "id_regiao")
        .select(
            "id_regiao",
            "nome_regiao",
            "participacao_industria",
            "total_criancas",
            "criancas_matriculadas",
            percentage("criancas_matriculadas", "total_criancas", 2)
            .cast("decimal(5,2)")
            .alias("pct_matriculadas"),
        )
        .orderBy(F.col("participacao_industria").desc_nulls_first(), "id_regiao")
    )


# The published report set: name -> report function.
REPORT_SET = {
    "agro_infantil": agriculture_child_hunger,
    "servicos_acesso": services_food_access,
    "saude_particular": private_care_economy,
    "renda_consumo": income_quartile_diet,
    "industria_matricula": industry_enrollment,
}


def child_hunger_by_income_quartile(
    model: Model, tiles: int = 4, min_age: int = 0, max_age: int = 14
) -> DataFrame:
    """Per income quartile, the share of children (min_age..max_age) in hungry households."""
    hh = household_child_hunger(model, min_age, max_age)
    quartiles = household_income_quartiles(model["familia"], tiles).select("id_familia", "quartil")
    return (
        hh.join(quartiles, "id_familia")
        .groupBy("quartil")
        .agg(
            F.sum("total_criancas").alias("total_criancas"),
            F.sum(
                F.when(F.col("inseguranca_infantil_flag") > 0, F.col("total_criancas"))
                .otherwise(0)
            ).alias("criancas_com_fome"),
        )
        .select(
            "quartil",
            "total_criancas",
            "criancas_com_fome",
            percentage("criancas_com_fome", "total_criancas", 2)
            .cast("decimal(5,2)")
            .alias("pct_com_fome"),
        )
        .orderBy("quartil")
    )


def private_care_by_income_quartile(
    model: Model, tiles: int = 4, keywords: Sequence[str] = PRIVATE_CARE_KEYWORDS
) -> DataFrame:
    """Per income quartile, the share of people who usually seek private care."""
    per_hh = model.profile().groupBy("id_familia").agg(
        F.count(F.lit(1)).alias("pessoas"),
        F.sum(F.when(contains_any("local_mais_frequente", keywords), 1).otherwise(0)).alias(
            "particular"
        ),
    )
    quartiles = household_income_quartiles(model["familia"], tiles).select("id_familia", "quartil")
    return (
        per_hh.join(quartiles, "id_familia")
        .groupBy("quartil")
        .agg(F.sum("pessoas").alias("total_pessoas"), F.sum("particular").alias("qtde_particular"))
        .select(
            "quartil",
            "total_pessoas",
            "qtde_particular",
            percentage("qtde_particular", "total_pessoas", 2)
            .cast("decimal(5,2)")
            .alias("pct_particular"),
        )
        .orderBy("quartil")
    )


MEASURES = ("proporcao_criancas_com_fome", "pct_dificuldade_acesso", "pct_particular",
            "pct_matriculadas")


def measured_people() -> dict[str, tuple[Column, Column]]:
    """For each welfare measure, which rows of the person profile it counts, and which of those as yes.

    The second is null where the answer is missing; of a hungry household both answers are known.
    """
    child, minor = F.col("idade").between(0, 14), F.col("idade") < 18
    hungry = F.col("menor_18_sentiu_fome").cast("int") + F.col("menor_18_sem_comer").cast("int") > 0
    return dict(zip(MEASURES, (
        (child, F.coalesce(hungry, F.lit(False))),
        (F.lit(True), F.col("morador_insuficiente")),
        (F.lit(True), contains_any("local_mais_frequente")),
        (minor, F.col("frequenta_escola_creche")),
    )))


def regional_welfare_summary(model: Model) -> DataFrame:
    """One row per economic region: its economy beside the four welfare measures.

    All measures come from one pass over the person profile.
    """
    profile = economy_profile(model).select(
        "id_regiao", "nome_regiao", "participacao_agro", "participacao_industria",
        "participacao_servicos", "pib_total",
    )
    sums = []
    for name, (counted, yes) in measured_people().items():
        sums.append(F.sum(counted.cast("long")).alias(f"{name}_total"))
        sums.append(F.sum(F.when(counted, yes.cast("long"))).alias(f"{name}_sim"))
    measured = model.profile().groupBy("id_regiao").agg(*sums)
    exact, *rounded = MEASURES
    return profile.join(measured, "id_regiao", "left").select(
        *profile.columns,
        percentage(f"{exact}_sim", f"{exact}_total", None).cast("double").alias(exact),
        *[percentage(f"{m}_sim", f"{m}_total", 2).cast("decimal(5,2)").alias(m) for m in rounded],
    )


def regional_measure_intervals(model: Model) -> DataFrame:
    """95% intervals of each region's welfare measures, with households as the sampled units.

    A measure is the ratio R of sum y to sum x over households, x being the people of a household that
    it counts and y those of them with a yes.  Its standard error, in percent, is
    100 * sqrt(n / (n - 1) * sum (y - R x)^2) / sum x over the n households with x > 0.  The squares are
    taken apart into sums of whole numbers, so one pass is enough and nothing cancels out.
    Regions without an economic row are left out.
    """
    counts = []
    for counted, yes in measured_people().values():
        counts += [F.sum(counted.cast("long")), F.sum((counted & F.coalesce(yes, F.lit(False))).cast("long"))]
    households = model.profile().groupBy("id_regiao", "id_familia").agg(
        *[c.alias(f"c{i}") for i, c in enumerate(counts)])
    cells = households.select("id_regiao", F.explode(F.array(*[
        F.struct(F.lit(m).alias("medida"), F.col(f"c{2 * i}").alias("x"), F.col(f"c{2 * i + 1}").alias("y"))
        for i, m in enumerate(MEASURES)])).alias("c")).select("id_regiao", "c.*").filter("x > 0")
    whole = lambda c: F.sum(c).cast("decimal(38,0)")
    x, y = F.col("x"), F.col("y")
    sums = cells.groupBy("id_regiao", "medida").agg(
        F.count(F.lit(1)).alias("familias"), whole(x).alias("sx"), whole(y).alias("sy"),
        whole(x * x).alias("sxx"), whole(x * y).alias("sxy"), whole(y * y).alias("syy"))
    # sum (y - R x)^2 * (sum x)^2
    spread = F.expr("sx * sx * syy - 2 * sx * sy * sxy + sy * sy * sxx").cast("double")
    n, total = F.col("familias").cast("double"), F.col("sx").cast("double")
    error = F.when(F.col("familias") > 1, 100 * F.sqrt(n / (n - 1) * spread) / (total * total))
    estimate = 100 * F.col("sy").cast("double") / total
    return sums.join(model["indicador_economico"], "id_regiao", "left_semi").select(
        "id_regiao", "medida", "familias", estimate.alias("estimativa"), error.alias("erro_padrao"),
        (estimate - 1.96 * error).alias("inferior"), (estimate + 1.96 * error).alias("superior"))


SECTORS = (("agro", "participacao_agro"), ("industria", "participacao_industria"),
           ("servicos", "participacao_servicos"))


def sector_outcome_correlation(summary: DataFrame) -> DataFrame:
    """Sample Pearson correlation of each sector share with each welfare measure across regions.

    Null when fewer than three regions have both values or either variance is zero.  The
    region rows are reduced to sums of x, y, x*x, y*y and x*y in one aggregation.
    """
    pairs = summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("setor"),
                        F.lit(m).alias("medida"),
                        F.col(col).cast("double").alias("x"),
                        F.col(m).cast("double").alias("y"),
                    )
                    for s, col in SECTORS
                    for m in MEASURES
                ]
            )
        ).alias("p")
    ).select("p.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.groupBy("setor", "medida").agg(
        F.count(F.lit(1)).alias("regioes"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
        F.corr("x", "y").alias("r"),
    )
    grid = summary.sparkSession.range(1).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("setor"), F.lit(m).alias("medida"))
                    for s, _ in SECTORS
                    for m in MEASURES
                ]
            )
        ).alias("g")
    ).select("g.*")
    return grid.join(stats, ["setor", "medida"], "left").select(
        "setor",
        "medida",
        F.coalesce("regioes", F.lit(0)).cast("long").alias("regioes"),
        F.when(
            (F.col("regioes") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r")
        ).alias("pearson"),
    )


def school_meal_vs_enrollment(model: Model, age_below: int = 18) -> DataFrame:
    """Children by (attendance from the meal answer, enrolment answer) pair."""
    kids = model["pessoa"].filter(F.col("idade") < age_below).select("id_pessoa")
    return (
        kids.join(model["escolaridade"], "id_pessoa")
        .groupBy("frequenta_escola_creche", "matriculado")
        .agg(F.count(F.lit(1)).alias("criancas"))
    )


def household_size_distribution(model: Model) -> DataFrame:
    """Per region, how many households have each number of members."""
    sizes = model.profile().groupBy("id_regiao", "id_familia").agg(
        F.count(F.lit(1)).alias("moradores")
    )
    return (
        sizes.groupBy("id_regiao", "moradores")
        .agg(F.count(F.lit(1)).alias("familias"))
        .join(model["regiao"], "id_regiao")
        .select("id_regiao", "nome_regiao", "moradores", "familias")
    )


def age_sex_structure(model: Model, band: int = 5) -> DataFrame:
    """People per region, sex code and age band (band = 5 * floor(age / 5))."""
    return (
        model.profile()
        .groupBy(
            "id_regiao",
            "sexo",
            (F.floor(F.col("idade") / band) * band).cast("int").alias("faixa_inicio"),
        )
        .agg(F.count(F.lit(1)).alias("pessoas"))
    )


def food_insecurity_flags_by_region(model: Model) -> DataFrame:
    """Per region and food-security question: households answering yes, no, or nothing."""
    hh = model["seguranca_alimentar"].join(
        model["familia"].select("id_familia", "id_regiao"), "id_familia"
    )
    pairs = hh.select(
        "id_regiao",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("pergunta"), F.col(c).alias("v"))
                  for c in FOOD_SECURITY_FLAGS]
            )
        ).alias("p"),
    ).select("id_regiao", "p.pergunta", "p.v")
    return pairs.groupBy("id_regiao", "pergunta").agg(
        F.sum(F.when(F.col("v"), 1).otherwise(0)).cast("long").alias("sim"),
        F.sum(F.when(~F.col("v"), 1).otherwise(0)).cast("long").alias("nao"),
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).cast("long").alias("sem_resposta"),
    )


def food_insecurity_levels_by_region(model: Model) -> DataFrame:
    """Per region, households by how many of the twelve food-security questions they answered
    yes (0 to 12); answers left blank count as not yes, and a household with no answer at all
    has a null level."""
    flags = [F.col(c) for c in FOOD_SECURITY_FLAGS]
    yes = sum(F.coalesce(c.cast("int"), F.lit(0)) for c in flags)
    answered = F.greatest(*[c.isNotNull().cast("int") for c in flags]) == 1
    levels = model["seguranca_alimentar"].select(
        "id_familia", F.when(answered, yes).cast("int").alias("respostas_sim")
    )
    return (
        levels.join(model["familia"].select("id_familia", "id_regiao"), "id_familia")
        .groupBy("id_regiao", "respostas_sim")
        .agg(F.count(F.lit(1)).alias("familias"))
    )


# Score from which a household is mildly, moderately and severely food-insecure.
CUTS_WITH_MINORS, CUTS_WITHOUT_MINORS = (1, 6, 10), (1, 4, 6)


def food_insecurity_severity_by_region(
    model: Model, with_minors: Sequence[int] = CUTS_WITH_MINORS, without_minors: Sequence[int] = CUTS_WITHOUT_MINORS
) -> DataFrame:
    """Households per region by how severely they lack food.

    The score counts a household's yes answers to all twelve questions if someone in it is under 18, and
    to the eight about residents and adults otherwise.  Households without any answer to these have no
    class.  Every region with households has a row.
    """
    minors = model["pessoa"].groupBy("id_familia").agg(F.max(F.col("idade") < 18).alias("minors"))
    adult = [c for c in FOOD_SECURITY_FLAGS if c.startswith(("morador_", "adulto_"))]

    def classify(flags: Sequence[str], cuts: Sequence[int]) -> Column:
        score = sum(F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in flags)
        level = sum((score >= cut).cast("int") for cut in cuts)
        return F.when(F.coalesce(*flags).isNotNull(), level)

    levels = (
        model["seguranca_alimentar"].join(model["familia"].select("id_familia", "id_regiao"), "id_familia")
        .join(minors, "id_familia", "left")
        .select("id_regiao", F.when(F.col("minors"), classify(FOOD_SECURITY_FLAGS, with_minors))
                .otherwise(classify(adult, without_minors)).alias("level"))
    )
    names = ("seguras", "leves", "moderadas", "graves")
    counted = levels.groupBy("id_regiao").agg(
        *[F.count_if(F.col("level") == i).alias(name) for i, name in enumerate(names)],
        F.count_if(F.col("level").isNull()).alias("sem_classe"))
    return counted.join(model["regiao"], "id_regiao").select("id_regiao", "nome_regiao", *names, "sem_classe")
