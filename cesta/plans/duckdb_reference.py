"""Reference SQL for DuckDB: each query's result stated independently of Spark.

The raw tables are DuckDB views named survey_answers, survey_deliveries and
economic_accounts.  ``MODEL`` rebuilds the eleven model tables with window functions on one
node (row_number for file order and household numbering, ntile for quartiles), which is
fine for checking small inputs; every constant below ends with a SELECT over those CTEs.

DuckDB divides decimals in double precision, so rounded percentages are computed with
integer arithmetic: round(100 * n / d, p) = (2 * 100 * 10^p * n + d) // (2 * d) / 10^p.
"""

from __future__ import annotations

from cesta.functions.answers import ANSWER_COLUMNS, FOOD_SECURITY_FLAGS, TRUE_ANSWERS
from cesta.functions.cells import MISSING_TOKENS

# White space as Unicode defines it (RE2's \s covers only ASCII space, tab and line breaks).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _present(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _truth(c: str) -> str:
    words = "|".join(("" + _WS + "+").join(w.split()) for w in TRUE_ANSWERS)
    pattern = f"(?i){_WS}*(?:{words}){_WS}*"
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE regexp_full_match({c}, '{pattern}') END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(c: str, precision: int, cast: str = "CAST") -> str:
    text = _strip(f"replace(replace({_present(c)}, '.', ''), ',', '.')")
    return f"{cast}({text} AS DECIMAL({precision},2))"


def _age(c: str) -> str:
    return f"CAST(trunc(TRY_CAST({_strip(_present(c))} AS DECIMAL(38,18))) AS INTEGER)"


def _pct(n: str, d: str, places: int) -> str:
    scale = 10 ** places
    return (
        f"CAST((2 * {100 * scale} * CAST({n} AS HUGEINT) + {d}) // (2 * {d}) / {scale}.0 "
        f"AS DECIMAL(18,{places}))"
    )


def _pct_or_null(n: str, d: str, places: int, typ: str) -> str:
    return f"CAST(CASE WHEN {d} = 0 OR {n} IS NULL THEN NULL ELSE {_pct(n, d, places)} END AS {typ})"


_SEX = "CASE sexo WHEN 'Masculino' THEN 'M' WHEN 'Feminino' THEN 'F' ELSE 'O' END"
_ECON = (
    ("valor_pib", "pib_total", 15),
    ("participacao_regiao_brasil", "participacao_regiao_brasil", 5),
    ("impostos_totais", "impostos_total", 15),
    ("participacao_regiao_impostos", "participacao_regiao_impostos", 5),
    ("total_vab", "total_vab", 15),
    ("participacao_agro", "participacao_agro", 5),
    ("participacao_industria", "participacao_industria", 5),
    ("participacao_servicos", "participacao_servicos", 5),
)
_KEY = ("nome_regiao", "situacao", "renda_familiar", "tipo_morada")

MODEL = f"""
WITH numbered AS (
    SELECT s.*,
           {", ".join(f"{_present(k)} AS k_{k}" for k in _KEY)},
           row_number() OVER (ORDER BY entrega_id, linha) AS row_ord
    FROM survey_answers s
),
lines AS (
    SELECT *, min(row_ord) OVER (PARTITION BY {", ".join(f"k_{k}" for k in _KEY)}) AS first_ord
    FROM numbered
),
keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY first_ord) AS id_familia, row_ord = first_ord AS primeira
    FROM lines
),
region_keys AS (
    SELECT nome_regiao, 0 AS src, min(linha) AS o FROM economic_accounts GROUP BY nome_regiao
    UNION ALL
    SELECT k_nome_regiao, 1, min(row_ord) FROM lines
    WHERE k_nome_regiao NOT IN (SELECT nome_regiao FROM economic_accounts)
    GROUP BY k_nome_regiao
),
regiao AS (
    SELECT CAST(row_number() OVER (ORDER BY src, o) AS BIGINT) AS id_regiao, nome_regiao
    FROM region_keys
),
econ_first AS (
    SELECT e.* FROM economic_accounts e
    WHERE e.linha = (SELECT min(x.linha) FROM economic_accounts x WHERE x.nome_regiao = e.nome_regiao)
),
econ AS (
    SELECT CAST(row_number() OVER (ORDER BY e.linha) AS BIGINT) AS id_indicador, r.id_regiao,
           e.nome_regiao,
           {", ".join(f"{_number('e.' + raw, p)} AS {name}" for raw, name, p in _ECON)}
    FROM econ_first e JOIN regiao r ON r.nome_regiao = e.nome_regiao
),
indicador_economico AS (SELECT id_indicador, id_regiao FROM econ),
pib AS (SELECT id_regiao, id_indicador, pib_total, participacao_regiao_brasil FROM econ),
impostos AS (SELECT id_regiao, id_indicador, impostos_total, participacao_regiao_impostos FROM econ),
valor_adicionado_bruto AS (
    SELECT id_indicador, total_vab, participacao_agro, participacao_industria, participacao_servicos
    FROM econ
),
familia AS (
    SELECT CAST(k.id_familia AS BIGINT) AS id_familia, r.id_regiao, k.k_situacao AS situacao,
           {_number('k.k_renda_familiar', 10, 'TRY_CAST')} AS renda_familiar,
           k.k_tipo_morada AS tipo_moradia, CAST(NULL AS BOOLEAN) AS acesso_internet
    FROM keyed k JOIN regiao r ON r.nome_regiao = k.k_nome_regiao
    WHERE k.primeira
),
pessoa AS (
    SELECT CAST(row_ord AS BIGINT) AS id_pessoa, CAST(id_familia AS BIGINT) AS id_familia,
           {_SEX} AS sexo, {_age('idade')} AS idade
    FROM keyed
),
alimentacao AS (
    SELECT CAST(row_ord AS BIGINT) AS id_pessoa,
           {_truth('consome_frutas_frequentemente')} AS consome_frutas_frequentemente,
           {_truth('consome_alimentos_ultraprocessados')} AS consome_alimentos_ultraprocessados,
           {_present('refeicao_escola_creche')} AS refeicao_escola_creche,
           CAST(NULL AS BOOLEAN) AS dificuldade_acesso_alimento_saudavel
    FROM keyed
),
escolaridade AS (
    SELECT CAST(row_ord AS BIGINT) AS id_pessoa,
           {_truth('refeicao_escola_creche')} AS frequenta_escola_creche,
           {_truth('matriculado')} AS matriculado
    FROM keyed
),
acesso_saude AS (
    SELECT CAST(row_ord AS BIGINT) AS id_pessoa, {_present('local_mais_frequente')} AS local_mais_frequente
    FROM keyed
),
seguranca_alimentar AS (
    SELECT CAST(id_familia AS BIGINT) AS id_familia,
           {", ".join(f"{_truth(c)} AS {c}" for c in FOOD_SECURITY_FLAGS)}
    FROM keyed WHERE primeira
),
quartis AS (
    SELECT id_familia, renda_familiar,
           CAST(ntile(4) OVER (ORDER BY renda_familiar NULLS LAST, id_familia) AS INTEGER) AS quartil
    FROM familia
),
economy AS (
    SELECT e.id_regiao, e.nome_regiao, e.id_indicador, e.pib_total, e.participacao_regiao_brasil,
           e.impostos_total, e.participacao_regiao_impostos, e.total_vab, e.participacao_agro,
           e.participacao_industria, e.participacao_servicos
    FROM econ e
),
people AS (
    -- every survey line as a person, with the answers that its household's first line gave
    SELECT k.id_familia, r.id_regiao, {_age('k.idade')} AS years,
           first_value({_truth('menor_18_sentiu_fome')}) OVER home AS felt_hunger,
           first_value({_truth('menor_18_sem_comer')}) OVER home AS went_without,
           first_value({_truth('morador_insuficiente')}) OVER home AS lacked_food,
           {_truth('refeicao_escola_creche')} AS at_school,
           {_truth('consome_frutas_frequentemente')} AS fruit,
           {_truth('consome_alimentos_ultraprocessados')} AS ultra,
           coalesce(regexp_matches(lower({_present('local_mais_frequente')}), 'particular|privada'), false)
               AS private_care
    FROM keyed k JOIN regiao r ON r.nome_regiao = k.nome_regiao
    WINDOW home AS (PARTITION BY k.id_familia ORDER BY k.row_ord)
),
region_counts AS (
    SELECT id_regiao, count(*) AS everyone, count(*) FILTER (private_care) AS private,
           sum(lacked_food::INTEGER) AS lacking,
           count(*) FILTER (years BETWEEN 0 AND 14) AS children,
           count(*) FILTER (years BETWEEN 0 AND 14 AND felt_hunger IS NOT NULL
                            AND went_without IS NOT NULL AND (felt_hunger OR went_without)) AS hungry,
           count(*) FILTER (years < 18) AS minors,
           sum(at_school::INTEGER) FILTER (years < 18) AS attending
    FROM people GROUP BY id_regiao
),
region_hunger AS (SELECT id_regiao, children AS total, hungry FROM region_counts WHERE children > 0),
region_access AS (SELECT id_regiao, everyone AS total, lacking FROM region_counts),
region_care AS (SELECT id_regiao, everyone AS total, private FROM region_counts),
region_school AS (SELECT id_regiao, minors AS total, attending FROM region_counts WHERE minors > 0),
hh_children AS (
    SELECT any_value(id_regiao) AS id_regiao, id_familia, count(*) AS total_criancas,
           max(felt_hunger::INTEGER + went_without::INTEGER) AS inseguranca_infantil_flag
    FROM people WHERE years BETWEEN 0 AND 14 GROUP BY id_familia
),
kids_diet AS (
    SELECT quartil, id_regiao, renda_familiar, fruit, ultra
    FROM people JOIN quartis USING (id_familia) WHERE years < 18
)
"""

_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("regiao", "indicador_economico", "pib", "impostos", "valor_adicionado_bruto",
              "familia", "pessoa", "alimentacao", "escolaridade", "acesso_saude",
              "seguranca_alimentar")
)

_TAILS: dict[str, str] = {
    "load_survey_model": _COUNTS,
    "resume_load_after_stop": _COUNTS,
    "load_regions": "SELECT id_regiao, nome_regiao FROM regiao",
    "load_economic_tables": "SELECT * FROM econ",
    "build_indicators": "SELECT * FROM indicador_economico",
    "build_gdp_facts": "SELECT * FROM pib",
    "build_tax_facts": "SELECT * FROM impostos",
    "build_value_added_facts": "SELECT * FROM valor_adicionado_bruto",
    "build_households": "SELECT * FROM familia",
    "build_people": "SELECT * FROM pessoa",
    "build_diet": "SELECT * FROM alimentacao",
    "build_schooling": "SELECT * FROM escolaridade",
    "build_health_access": "SELECT * FROM acesso_saude",
    "build_food_security": "SELECT * FROM seguranca_alimentar",
    "region_economic_profile": "SELECT * FROM economy",
    "upsert_economic_regions": "SELECT id_indicador, id_regiao, nome_regiao, pib_total, total_vab FROM econ",
    "survey_file_order": "SELECT entrega_id, linha, CAST(row_ord AS BIGINT) AS row_ord FROM lines",
    "household_ids": "SELECT entrega_id, linha, CAST(id_familia AS BIGINT) AS id_familia, primeira FROM keyed",
    "household_income_quartiles": "SELECT * FROM quartis",
    "household_child_hunger": (
        "SELECT id_regiao, id_familia, CAST(total_criancas AS BIGINT) AS total_criancas, "
        "inseguranca_infantil_flag FROM hh_children"
    ),
    "agriculture_child_hunger": f"""
        SELECT e.id_regiao, e.nome_regiao, e.participacao_agro,
               CAST(100.0 * h.hungry / h.total AS DOUBLE) AS proporcao_criancas_com_fome
        FROM economy e JOIN region_hunger h ON h.id_regiao = e.id_regiao
        ORDER BY e.participacao_agro DESC NULLS FIRST""",
    "services_food_access": f"""
        SELECT e.nome_regiao, e.participacao_servicos,
               {_pct_or_null('a.lacking', 'a.total', 2, 'DECIMAL(5,2)')} AS pct_dificuldade_acesso
        FROM economy e JOIN region_access a ON a.id_regiao = e.id_regiao
        WHERE e.participacao_servicos > 40""",
    "private_care_economy": f"""
        SELECT e.id_regiao, e.nome_regiao, CAST(c.private AS BIGINT) AS qtde_particular,
               CAST(c.total AS BIGINT) AS total_pessoas,
               {_pct_or_null('c.private', 'c.total', 2, 'DECIMAL(5,2)')} AS pct_particular,
               e.participacao_servicos, e.participacao_industria, e.pib_total, e.impostos_total
        FROM economy e JOIN region_care c ON c.id_regiao = e.id_regiao""",
    "income_quartile_diet": f"""
        SELECT quartil,
               CAST(round(min(renda_familiar) / 10, 0) AS DECIMAL(10,0)) AS min_renda,
               CAST(round(max(renda_familiar) / 10, 0) AS DECIMAL(10,0)) AS max_renda,
               CAST(COUNT(*) AS BIGINT) AS total_criancas,
               CAST(SUM(CAST(fruit AS INTEGER)) AS BIGINT) AS qtd_criancas_frutas,
               CAST(SUM(CAST(ultra AS INTEGER)) AS BIGINT) AS qtd_criancas_ultra,
               {_pct_or_null('SUM(CAST(fruit AS INTEGER))', 'COUNT(*)', 1, 'DECIMAL(4,1)')} AS pct_frutas,
               {_pct_or_null('SUM(CAST(ultra AS INTEGER))', 'COUNT(*)', 1, 'DECIMAL(4,1)')} AS pct_ultraprocessados
        FROM kids_diet GROUP BY quartil""",
    "diet_by_income_quartile_and_region": f"""
        SELECT id_regiao, quartil,
               CAST(COUNT(*) AS BIGINT) AS total_criancas,
               CAST(SUM(CAST(fruit AS INTEGER)) AS BIGINT) AS qtd_criancas_frutas,
               CAST(SUM(CAST(ultra AS INTEGER)) AS BIGINT) AS qtd_criancas_ultra,
               {_pct_or_null('SUM(CAST(fruit AS INTEGER))', 'COUNT(*)', 1, 'DECIMAL(4,1)')} AS pct_frutas,
               {_pct_or_null('SUM(CAST(ultra AS INTEGER))', 'COUNT(*)', 1, 'DECIMAL(4,1)')} AS pct_ultraprocessados
        FROM kids_diet GROUP BY id_regiao, quartil""",
    "industry_enrollment": f"""
        SELECT e.id_regiao, e.nome_regiao, e.participacao_industria,
               CAST(s.total AS BIGINT) AS total_criancas,
               CAST(s.attending AS BIGINT) AS criancas_matriculadas,
               {_pct_or_null('s.attending', 's.total', 2, 'DECIMAL(5,2)')} AS pct_matriculadas
        FROM economy e JOIN region_school s ON s.id_regiao = e.id_regiao""",
    "child_hunger_by_income_quartile": f"""
        SELECT q.quartil, CAST(SUM(h.total_criancas) AS BIGINT) AS total_criancas,
               CAST(SUM(CASE WHEN h.inseguranca_infantil_flag > 0 THEN h.total_criancas ELSE 0 END)
                    AS BIGINT) AS criancas_com_fome,
               {_pct_or_null('SUM(CASE WHEN h.inseguranca_infantil_flag > 0 THEN h.total_criancas ELSE 0 END)', 'SUM(h.total_criancas)', 2, 'DECIMAL(5,2)')} AS pct_com_fome
        FROM hh_children h JOIN quartis q ON q.id_familia = h.id_familia
        GROUP BY q.quartil""",
    "private_care_by_income_quartile": f"""
        SELECT q.quartil, CAST(COUNT(*) AS BIGINT) AS total_pessoas,
               CAST(SUM(CASE WHEN a.local_mais_frequente ILIKE '%particular%'
                     OR a.local_mais_frequente ILIKE '%privada%' THEN 1 ELSE 0 END) AS BIGINT)
                   AS qtde_particular,
               {_pct_or_null("SUM(CASE WHEN a.local_mais_frequente ILIKE '%particular%' OR a.local_mais_frequente ILIKE '%privada%' THEN 1 ELSE 0 END)", 'COUNT(*)', 2, 'DECIMAL(5,2)')} AS pct_particular
        FROM pessoa p JOIN acesso_saude a ON a.id_pessoa = p.id_pessoa
        JOIN quartis q ON q.id_familia = p.id_familia
        GROUP BY q.quartil""",
    "regional_welfare_summary": f"""
        SELECT e.id_regiao, e.nome_regiao, e.participacao_agro, e.participacao_industria,
               e.participacao_servicos, e.pib_total,
               CAST(100.0 * h.hungry / NULLIF(h.total, 0) AS DOUBLE) AS proporcao_criancas_com_fome,
               {_pct_or_null('a.lacking', 'a.total', 2, 'DECIMAL(5,2)')} AS pct_dificuldade_acesso,
               {_pct_or_null('c.private', 'c.total', 2, 'DECIMAL(5,2)')} AS pct_particular,
               {_pct_or_null('s.attending', 's.total', 2, 'DECIMAL(5,2)')} AS pct_matriculadas
        FROM economy e
        LEFT JOIN region_hunger h ON h.id_regiao = e.id_regiao
        LEFT JOIN region_access a ON a.id_regiao = e.id_regiao
        LEFT JOIN region_care c ON c.id_regiao = e.id_regiao
        LEFT JOIN region_school s ON s.id_regiao = e.id_regiao""",
    "school_meal_vs_enrollment": """
        SELECT e.frequenta_escola_creche, e.matriculado, CAST(COUNT(*) AS BIGINT) AS criancas
        FROM pessoa p JOIN escolaridade e ON e.id_pessoa = p.id_pessoa
        WHERE p.idade < 18 GROUP BY ALL""",
    "household_size_distribution": """
        SELECT f.id_regiao, r.nome_regiao, CAST(m.n AS BIGINT) AS moradores,
               CAST(COUNT(*) AS BIGINT) AS familias
        FROM (SELECT id_familia, COUNT(*) AS n FROM pessoa GROUP BY id_familia) m
        JOIN familia f ON f.id_familia = m.id_familia JOIN regiao r ON r.id_regiao = f.id_regiao
        GROUP BY ALL""",
    "age_sex_structure_by_region": """
        SELECT f.id_regiao, p.sexo, CAST(5 * floor(p.idade / 5) AS INTEGER) AS faixa_inicio,
               CAST(COUNT(*) AS BIGINT) AS pessoas
        FROM pessoa p JOIN familia f ON f.id_familia = p.id_familia GROUP BY ALL""",
    "food_insecurity_flags_by_region": " UNION ALL ".join(
        f"""SELECT f.id_regiao, '{c}' AS pergunta,
               CAST(COUNT(*) FILTER (WHERE s.{c}) AS BIGINT) AS sim,
               CAST(COUNT(*) FILTER (WHERE NOT s.{c}) AS BIGINT) AS nao,
               CAST(COUNT(*) FILTER (WHERE s.{c} IS NULL) AS BIGINT) AS sem_resposta
            FROM seguranca_alimentar s JOIN familia f ON f.id_familia = s.id_familia
            GROUP BY f.id_regiao"""
        for c in FOOD_SECURITY_FLAGS
    ),
    "food_insecurity_levels_by_region": f"""
        SELECT f.id_regiao,
               CAST(CASE WHEN {" OR ".join(f"s.{c} IS NOT NULL" for c in FOOD_SECURITY_FLAGS)}
                    THEN {" + ".join(f"coalesce(CAST(s.{c} AS INTEGER), 0)" for c in FOOD_SECURITY_FLAGS)}
                    END AS INTEGER) AS respostas_sim,
               CAST(COUNT(*) AS BIGINT) AS familias
        FROM seguranca_alimentar s JOIN familia f ON f.id_familia = s.id_familia
        GROUP BY ALL""",
    "person_profile_view": """
        SELECT p.id_pessoa, p.id_familia, f.id_regiao, r.nome_regiao, p.sexo, p.idade,
               f.renda_familiar, f.situacao, a.consome_frutas_frequentemente,
               a.consome_alimentos_ultraprocessados, e.frequenta_escola_creche,
               h.local_mais_frequente, s.menor_18_sentiu_fome, s.menor_18_sem_comer,
               s.morador_insuficiente
        FROM pessoa p JOIN familia f ON f.id_familia = p.id_familia
        JOIN regiao r ON r.id_regiao = f.id_regiao
        JOIN alimentacao a ON a.id_pessoa = p.id_pessoa
        JOIN escolaridade e ON e.id_pessoa = p.id_pessoa
        JOIN acesso_saude h ON h.id_pessoa = p.id_pessoa
        JOIN seguranca_alimentar s ON s.id_familia = p.id_familia""",
    "audit_domains": """
        SELECT id_pessoa, 'idade' AS rule, CAST(idade AS VARCHAR) AS value FROM pessoa WHERE idade < 0
        UNION ALL
        SELECT id_pessoa, 'sexo', sexo FROM pessoa WHERE sexo NOT IN ('M', 'F', 'O')""",
    "run_report_set": """
        SELECT 'agro_infantil' AS report, CAST(COUNT(*) AS BIGINT) AS row_count
            FROM economy e JOIN region_hunger h ON h.id_regiao = e.id_regiao
        UNION ALL SELECT 'servicos_acesso', COUNT(*) FROM economy e
            JOIN region_access a ON a.id_regiao = e.id_regiao WHERE e.participacao_servicos > 40
        UNION ALL SELECT 'saude_particular', COUNT(*) FROM economy e
            JOIN region_care c ON c.id_regiao = e.id_regiao
        UNION ALL SELECT 'renda_consumo', COUNT(DISTINCT quartil) FROM kids_diet
        UNION ALL SELECT 'industria_matricula', COUNT(*) FROM economy e
            JOIN region_school s ON s.id_regiao = e.id_regiao""",
}

# Queries over the raw lines only.
_RAW: dict[str, str] = {
    "parse_answer_flags": "SELECT entrega_id, linha, "
    + ", ".join(f"{_truth(c)} AS {c}" for c in ANSWER_COLUMNS)
    + " FROM survey_answers",
    "recode_sex": f"SELECT entrega_id, linha, sexo AS sexo_raw, {_SEX} AS sexo FROM survey_answers",
    "parse_ages": f"""
        SELECT entrega_id, linha, idade AS idade_raw, {_age('idade')} AS idade,
               coalesce({_age('idade')} >= 0, false) AS valida
        FROM survey_answers""",
    "parse_locale_numbers": " UNION ALL ".join(
        [
            f"""SELECT 'economic_accounts' AS source, '{raw}' AS "column", {raw} AS raw,
                   {_number(raw, 17, 'TRY_CAST')} AS valor
                FROM economic_accounts WHERE {_present(raw)} IS NOT NULL"""
            for raw, _, _ in _ECON
        ]
        + [
            f"""SELECT 'survey_answers', 'renda_familiar', renda_familiar,
                   {_number('renda_familiar', 17, 'TRY_CAST')}
                FROM survey_answers WHERE {_present('renda_familiar')} IS NOT NULL"""
        ]
    ),
    "repeated_survey_lines": """
        SELECT entrega_id, linha, CAST(COUNT(*) AS BIGINT) AS copies
        FROM survey_answers GROUP BY entrega_id, linha HAVING COUNT(*) > 1""",
    "delivery_line_count_check": """
        SELECT d.entrega_id, d.arquivo, CAST(d.linhas_declaradas AS BIGINT) AS linhas_declaradas,
               CAST(coalesce(r.n, 0) AS BIGINT) AS linhas_recebidas,
               CAST(coalesce(r.extra, 0) AS BIGINT) AS linhas_repetidas,
               d.linhas_declaradas = coalesce(r.n, 0) AS confere
        FROM survey_deliveries d LEFT JOIN (
            SELECT entrega_id, COUNT(DISTINCT linha) AS n, COUNT(*) - COUNT(DISTINCT linha) AS extra
            FROM survey_answers GROUP BY entrega_id
        ) r ON r.entrega_id = d.entrega_id""",
    "answer_vocabulary_profile": " UNION ALL ".join(
        f"""SELECT '{c}' AS "column", {c} AS raw, CAST(COUNT(*) AS BIGINT) AS linhas,
                   {_truth(c)} AS valor
            FROM survey_answers GROUP BY {c}"""
        for c in ANSWER_COLUMNS
    ),
    "stream_region_totals": f"""
        SELECT nome_regiao, CAST(COUNT(*) AS BIGINT) AS pessoas,
               CAST(COUNT(*) FILTER (WHERE {_age('idade')} BETWEEN 0 AND 14) AS BIGINT) AS criancas,
               CAST(COUNT(*) FILTER (WHERE {_age('idade')} BETWEEN 0 AND 14
                   AND {_truth('menor_18_sentiu_fome')} IS NOT NULL
                   AND {_truth('menor_18_sem_comer')} IS NOT NULL
                   AND ({_truth('menor_18_sentiu_fome')} OR {_truth('menor_18_sem_comer')}))
                   AS BIGINT) AS criancas_com_fome
        FROM survey_answers GROUP BY nome_regiao""",
    "stream_daily_interviews": """
        SELECT nome_regiao, CAST(timezone('UTC', data_entrevista) AS DATE) AS dia,
               CAST(COUNT(*) AS BIGINT) AS entrevistas
        FROM survey_answers WHERE data_entrevista IS NOT NULL GROUP BY ALL""",
    "stream_dedupe_lines": "SELECT DISTINCT * FROM survey_answers",
    "stream_late_lines_monitor": """
        SELECT CAST(timezone('UTC', d.recebido_em) AS DATE) AS dia_recebimento,
               CAST(COUNT(*) AS BIGINT) AS linhas,
               CAST(COUNT(*) FILTER (WHERE s.data_entrevista IS NOT NULL
                   AND d.recebido_em - s.data_entrevista > INTERVAL 7 DAYS) AS BIGINT) AS atrasadas,
               CAST(COUNT(*) FILTER (WHERE s.data_entrevista IS NULL) AS BIGINT) AS sem_data
        FROM survey_answers s JOIN survey_deliveries d ON d.entrega_id = s.entrega_id
        GROUP BY ALL""",
    "stream_survey_to_people": f"""
        SELECT entrega_id, linha, nome_regiao, {_SEX} AS sexo, {_age('idade')} AS idade,
               {_truth('consome_frutas_frequentemente')} AS consome_frutas_frequentemente,
               {_truth('consome_alimentos_ultraprocessados')} AS consome_alimentos_ultraprocessados,
               {_truth('refeicao_escola_creche')} AS frequenta_escola_creche,
               {_truth('matriculado')} AS matriculado
        FROM survey_answers""",
    "stream_household_first_answers": f"""
        SELECT {", ".join(f"k_{k} AS {k}" for k in _KEY)}, entrega_id, linha,
               {", ".join(f"{_truth(c)} AS {c}" for c in FOOD_SECURITY_FLAGS)}
        FROM (SELECT s.*, {", ".join(f"{_present(k)} AS k_{k}" for k in _KEY)},
                     row_number() OVER (PARTITION BY {", ".join(_present(k) for k in _KEY)}
                                        ORDER BY d.recebido_em, s.entrega_id, s.linha) AS pos
              FROM survey_answers s JOIN survey_deliveries d ON d.entrega_id = s.entrega_id) x
        WHERE pos = 1""",
    "read_survey_csv": "SELECT entrega_id, linha, data_entrevista, "
    + ", ".join(
        f"{_present(c)} AS {c}"
        for c in ("nome_regiao", "situacao", "renda_familiar", "tipo_morada", "sexo", "idade",
                  "consome_frutas_frequentemente", "consome_alimentos_ultraprocessados",
                  "refeicao_escola_creche", "matriculado", "local_mais_frequente",
                  *FOOD_SECURITY_FLAGS)
    )
    + " FROM survey_answers",
    "read_economic_csv": "SELECT linha, "
    + ", ".join(f"{_present(c)} AS {c}" for c in ("nome_regiao", *[r for r, _, _ in _ECON]))
    + " FROM economic_accounts",
}


_PK = {
    "regiao": ("id_regiao",), "familia": ("id_familia",), "pessoa": ("id_pessoa",),
    "acesso_saude": ("id_pessoa",), "escolaridade": ("id_pessoa",), "alimentacao": ("id_pessoa",),
    "seguranca_alimentar": ("id_familia",), "indicador_economico": ("id_indicador",),
    "valor_adicionado_bruto": ("id_indicador",), "impostos": ("id_regiao", "id_indicador"),
    "pib": ("id_regiao", "id_indicador"),
}
_FK = (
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
_REQUIRED = [(t, c) for t, cols in _PK.items() for c in cols] + [
    (t, c) for t, c in (
        ("regiao", "nome_regiao"), ("familia", "id_regiao"), ("pessoa", "id_familia"),
        ("pessoa", "sexo"), ("indicador_economico", "id_regiao"),
    )
]

_TAILS["audit_primary_keys"] = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table",
           concat_ws('|', {", ".join(f"coalesce(CAST({k} AS VARCHAR), 'NULL')" for k in key)}) AS key_value,
           CAST(COUNT(*) AS BIGINT) AS occurrences
        FROM {t} GROUP BY {", ".join(key)}
        HAVING COUNT(*) > 1 OR {" OR ".join(f"{k} IS NULL" for k in key)}"""
    for t, key in _PK.items()
)
_TAILS["audit_foreign_keys"] = " UNION ALL ".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS "column", CAST(x.{col} AS BIGINT) AS value,
           CAST(COUNT(*) AS BIGINT) AS "rows"
        FROM {c} x WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT {pc} FROM {p})
        GROUP BY x.{col}"""
    for c, col, p, pc in _FK
)
_TAILS["audit_not_null"] = " UNION ALL ".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {t}"""
    for t, c in _REQUIRED
)
_TAILS["reports_region_prefix_filter"] = _TAILS["run_report_set"].replace(
    "FROM economy e JOIN region_hunger h ON h.id_regiao = e.id_regiao",
    "FROM economy e JOIN region_hunger h ON h.id_regiao = e.id_regiao "
    "WHERE CAST(e.id_regiao AS VARCHAR) LIKE '43%'",
).replace(
    "JOIN region_care c ON c.id_regiao = e.id_regiao",
    "JOIN region_care c ON c.id_regiao = e.id_regiao WHERE CAST(e.id_regiao AS VARCHAR) LIKE '43%'",
).replace(
    "JOIN region_school s ON s.id_regiao = e.id_regiao",
    "JOIN region_school s ON s.id_regiao = e.id_regiao WHERE CAST(e.id_regiao AS VARCHAR) LIKE '43%'",
)

_TEXT_BOUNDED = ("nome_regiao", "situacao", "tipo_morada", "local_mais_frequente",
                 "refeicao_escola_creche")
_RAW["audit_type_bounds"] = " UNION ALL ".join(
    [
        f"""SELECT 'survey_answers' AS "table", '{c}' AS "column", {c} AS raw,
               CAST(COUNT(*) AS BIGINT) AS lines
            FROM survey_answers WHERE {_present(c)} IS NOT NULL AND length({c}) > 100 GROUP BY {c}"""
        for c in _TEXT_BOUNDED
    ]
    + [
        f"""SELECT 'survey_answers', 'renda_familiar', renda_familiar, CAST(COUNT(*) AS BIGINT)
            FROM survey_answers WHERE {_present('renda_familiar')} IS NOT NULL
              AND {_number('renda_familiar', 10, 'TRY_CAST')} IS NULL GROUP BY renda_familiar""",
        """SELECT 'economic_accounts', 'nome_regiao', nome_regiao, CAST(COUNT(*) AS BIGINT)
            FROM economic_accounts WHERE length(nome_regiao) > 100 GROUP BY nome_regiao""",
    ]
    + [
        f"""SELECT 'economic_accounts', '{raw}', {raw}, CAST(COUNT(*) AS BIGINT)
            FROM economic_accounts WHERE {_present(raw)} IS NOT NULL
              AND {_number(raw, p, 'TRY_CAST')} IS NULL GROUP BY {raw}"""
        for raw, _, p in _ECON
    ]
)
_RAW["quarantine_unloadable_lines"] = " UNION ALL ".join(
    [
        f"""SELECT entrega_id, linha, 'idade' AS reason, idade AS raw FROM survey_answers
            WHERE {_age('idade')} IS NULL OR {_age('idade')} < 0""",
        f"""SELECT entrega_id, linha, 'renda_familiar', renda_familiar FROM survey_answers
            WHERE {_present('renda_familiar')} IS NOT NULL
              AND {_number('renda_familiar', 10, 'TRY_CAST')} IS NULL""",
    ]
    + [
        f"""SELECT entrega_id, linha, 'length', {c} FROM survey_answers
            WHERE {_present(c)} IS NOT NULL AND length({c}) > 100"""
        for c in _TEXT_BOUNDED
    ]
)


def reference_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    out = {name: MODEL + tail for name, tail in _TAILS.items()}
    out.update(_RAW)
    return out
