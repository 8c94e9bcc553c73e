"""Quarterly statement jobs: archive expansion, consolidation, quality, refresh decisions, ticker split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import audit as A
from marketlake.operators import statements as ST
from marketlake.plans.prices import monthly_bars
from marketlake.session import cut_lineage
from marketlake.sources import archives as AR
from marketlake.sources import delimited as D
from marketlake.sources.tables import COMPANY_REGISTRY, LANDED_FILES, LOAD_AUDIT, LOOSE_FILES, PROCESSED_FILES, STATEMENT_LINES, read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STATEMENT_LINES)


def consolidated_lines(spark: SparkSession, base: str) -> DataFrame:
    return ST.consolidate(ST.latest_deliveries(_lines(spark, base)))


def statement_consolidation(spark: SparkSession, base: str) -> DataFrame:
    """Typed all-years statement lines, keeping each file's latest delivery."""
    return consolidated_lines(spark, base)


def statement_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the latest deliveries whose amount, code, tax id or reference date does not parse."""
    return ST.line_problems(ST.latest_deliveries(_lines(spark, base)))


def _archive_state(spark: SparkSession, base: str) -> DataFrame:
    state = A.latest_by_key(read_table(spark, base, LOAD_AUDIT), "quarterly_statements", "extract_zip")
    return state.select(
        F.regexp_extract("key", r"^itr_cia_aberta_(\d{4})\.zip$", 1).try_cast("int").alias("year"), "last_status"
    ).filter(F.col("year").isNotNull())


def statement_year_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Per statement file: replace (two newest years), skip (loaded successfully) or load."""
    return ST.year_actions(_lines(spark, base), _archive_state(spark, base))


def _registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, COMPANY_REGISTRY)


def statement_split_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    """Consolidated lines split by registry ticker: tax id, then name, then regulator code per statement."""
    return ST.split_by_ticker(consolidated_lines(spark, base), _registry(spark, base)).select(
        "ticker", "statement", "matched_by", "source_file", "line_no", "year", "cnpj_cia", "amount"
    )


def _filed_amounts(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """The amounts of the latest filing versions, and into how many tasks their lines are dealt."""
    keep = ("ordem_exerc", "dt_refer", "cd_conta", "versao", "dt_ini_exerc", "escala_moeda", "amount")
    lines, registry = consolidated_lines(spark, base), _registry(spark, base)
    companies = cut_lineage(ST.companies_of(lines))
    tasks = ST.tasks_for_lines(companies, registry)
    taken = ST.split_by_ticker(lines, registry, keep, companies, tasks)
    return ST.latest_filing_amounts(taken.where(ST.in_current_period()), tasks), tasks


def statement_amount_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker, statement, account and reference date, the current period's amount in the latest filing version."""
    return _filed_amounts(spark, base)[0]


def fundamentals_as_known(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's monthly close with the figures that had been delivered by the end of that month."""
    lines = _lines(spark, base)
    # Months that brought deliveries are as few as the calendar has.
    months = F.array(*[F.lit(r[0]) for r in lines.select(F.trunc("delivered_at", "month")).distinct().collect()]).cast("array<date>")
    known = ST.amounts_as_known(ST.with_replacement(ST.consolidate(lines)), _registry(spark, base), months)
    bars = monthly_bars(spark, base).select("ticker", F.col("month").alias("_month"), "close")
    bars = bars.withColumn("month", F.array_max(F.filter(months, lambda m: m <= F.col("_month"))))
    return bars.join(known, ["ticker", "month"]).select(
        "ticker", F.col("_month").alias("month"), "close", "statement", "cd_conta", "dt_refer", "versao", "escala_moeda", "amount"
    )


def statement_quarter_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Single-quarter amounts of flow statements, each beside the same quarter a year before."""
    return ST.quarter_amounts(*_filed_amounts(spark, base))


def statement_csv_consolidation(spark: SparkSession, base: str) -> DataFrame:
    """Typed lines of loose statement CSV files, whatever columns each has."""
    return D.statement_rows(read_table(spark, base, LOOSE_FILES))


def statement_delivery_changes(spark: SparkSession, base: str) -> DataFrame:
    """Reported figures that a new delivery of a statement file added, removed or changed."""
    return ST.delivery_changes(ST.consolidate(_lines(spark, base)))


STATEMENT_KINDS = tuple(f"{kind}_{scope}" for kind in ("BPA", "BPP", "DFC_MD", "DFC_MI", "DMPL", "DRA", "DRE", "DVA") for scope in ("con", "ind"))


def _due_years(spark: SparkSession, base: str, first_year: int, last_year: int | None) -> DataFrame:
    """``year`` and ``last``, the last of them."""
    dates = read_table(spark, base, LANDED_FILES).agg(F.max("modification_time").alias("at"))
    dates = dates.union(read_table(spark, base, LOAD_AUDIT).agg(F.max("ts")))
    seen = F.coalesce(F.year(F.max("at")), F.year(F.current_date()))
    last = dates.agg(F.greatest(F.lit(first_year), seen if last_year is None else F.lit(last_year)).alias("last"))
    return last.select("last", F.explode(F.sequence(F.lit(first_year), "last")).alias("year"))


def statement_restart_plan(spark: SparkSession, base: str, first_year: int = 2011, last_year: int | None = None) -> DataFrame:
    """Statement archives and per-ticker outputs still to run after a stop, each with the reason.

    Archives are due up to ``last_year``: unless given, the year of the latest landed file or audit record, or the
    current year where there are none.
    """
    steps = spark.createDataFrame([("extract", "download_zip"), ("extract_zip", "extract_zip")], "stage string, step string")
    archive = F.format_string("itr_cia_aberta_%d.zip", "year")
    archives = steps.crossJoin(_due_years(spark, base, first_year, last_year)).select(
        "stage", "step", archive.alias("key"), (F.col("year") > F.col("last") - 2).alias("newest"), archive.alias("path")
    )
    roots = _registry(spark, base).select(F.substring("ticker", 1, 4).alias("root")).where("root IS NOT NULL").distinct()
    step = F.concat(F.lit("transform_2/"), "root")
    outputs = roots.withColumn("kind", F.explode(F.array(*map(F.lit, STATEMENT_KINDS)))).select(
        F.lit("processed").alias("stage"), step.alias("step"), F.concat("root", F.lit("_itr_cia_aberta_"), "kind").alias("key"), F.lit(False).alias("newest")
    )
    outputs = outputs.withColumn("path", F.concat(F.lit("processed/cvm/"), "step", F.lit("/"), "key", F.lit(".csv")))
    landed = read_table(spark, base, LANDED_FILES).select(F.regexp_extract("path", r"/([^/]*)\z", 1).alias("path"))
    files = landed.union(read_table(spark, base, PROCESSED_FILES).select("path")).distinct()
    audit = read_table(spark, base, LOAD_AUDIT).where(F.col("pipeline") == "quarterly_statements")
    return A.items_to_run(archives.union(outputs), A.current_state(audit), files)


def ticker_filing_match(spark: SparkSession, base: str) -> DataFrame:
    """Per registry ticker and statement: the matching tier used, lines and companies selected."""
    return ST.filing_match(ST.companies_of(consolidated_lines(spark, base)), _registry(spark, base))


def unmatched_registry_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Registry tickers that match no line in some statements, with those statements."""
    return ST.unmatched_tickers(ticker_filing_match(spark, base))


def statement_archive_unpack(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the members of landed statement archives; unreadable archives flagged as failed."""
    return AR.unpack_archives(read_table(spark, base, LANDED_FILES))


def statement_archive_read(spark: SparkSession, base: str) -> DataFrame:
    """Statement members of landed archives parsed into rows, columns bound by header name."""
    rows, _ = AR.bind_statement_members(statement_archive_unpack(spark, base))
    return rows


def statement_archive_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Member lines whose field count differs from their header's."""
    _, rejects = AR.bind_statement_members(statement_archive_unpack(spark, base))
    return rejects


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB).


def sql_trim(c: str) -> str:
    """Trim leading and trailing Unicode white space in DuckDB SQL."""
    return f"regexp_replace({c}, '^[\\t-\\r\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')"


def _digits(c: str) -> str:
    return f"CASE WHEN regexp_full_match({sql_trim(c)}, '[0-9]+') THEN TRY_CAST({sql_trim(c)} AS BIGINT) END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({sql_trim(c)}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({sql_trim(c)} AS DATE) END"


AMOUNT_RE = r"-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,10})?"

LATEST_LINES_CTE = """lat AS (SELECT source_file, max(delivered_at) AS d FROM statement_lines GROUP BY source_file),
l AS (SELECT s.* FROM statement_lines s JOIN lat ON s.source_file = lat.source_file AND s.delivered_at = lat.d)"""

CONSOLIDATED_CTES = f"""{LATEST_LINES_CTE},
c AS (SELECT statement, year, source_file, line_no, delivered_at,
  {sql_trim('cnpj_cia')} AS cnpj_cia, {sql_trim('denom_cia')} AS denom_cia, {_digits('cd_cvm')} AS cd_cvm,
  {_date('dt_refer')} AS dt_refer, CAST({_digits('versao')} AS INTEGER) AS versao, {sql_trim('ordem_exerc')} AS ordem_exerc,
  {_date('dt_ini_exerc')} AS dt_ini_exerc, {_date('dt_fim_exerc')} AS dt_fim_exerc,
  {sql_trim('cd_conta')} AS cd_conta, {sql_trim('ds_conta')} AS ds_conta, {sql_trim('escala_moeda')} AS escala_moeda,
  CASE WHEN regexp_full_match({sql_trim('vl_conta')}, '{AMOUNT_RE}')
       THEN TRY_CAST(replace(replace({sql_trim('vl_conta')}, '.', ''), ',', '.') AS DECIMAL(28,10)) END AS amount
  FROM l)"""

STATEMENT_CONSOLIDATION_SQL = f"""WITH {CONSOLIDATED_CTES}
SELECT * FROM c"""

STATEMENT_BAD_LINES_SQL = f"""WITH {LATEST_LINES_CTE},
p AS (SELECT source_file, line_no, statement, year, list_filter([
    CASE WHEN vl_conta IS NULL OR NOT regexp_full_match({sql_trim('vl_conta')}, '{AMOUNT_RE}') THEN 'amount' END,
    CASE WHEN cd_cvm IS NULL OR NOT regexp_full_match({sql_trim('cd_cvm')}, '[0-9]+') THEN 'cd_cvm' END,
    CASE WHEN cnpj_cia IS NULL OR NOT regexp_full_match({sql_trim('cnpj_cia')}, '\\d{{2}}\\.\\d{{3}}\\.\\d{{3}}/\\d{{4}}-\\d{{2}}') THEN 'cnpj' END,
    CASE WHEN {_date('dt_refer')} IS NULL THEN 'dt_refer' END], lambda x: x IS NOT NULL) AS problems FROM l)
SELECT * FROM p WHERE len(problems) > 0"""

STATEMENT_YEAR_REFRESH_SQL = """WITH d AS (SELECT statement, year, delivered_at, count(*) AS n FROM statement_lines GROUP BY ALL),
f AS (SELECT statement, year, max(delivered_at) AS delivered_at, arg_max(n, delivered_at) AS lines FROM d GROUP BY statement, year),
st AS (SELECT key, status FROM (SELECT *, row_number() OVER (PARTITION BY key
    ORDER BY ts DESC, coalesce(status = 'failed', false) DESC, run_id DESC) AS rn
    FROM load_audit WHERE pipeline = 'quarterly_statements' AND stage = 'extract_zip') t WHERE rn = 1)
SELECT f.statement, f.year,
  CASE WHEN f.year >= (SELECT max(year) FROM f) - 1 THEN 'replace' WHEN st.status = 'successful' THEN 'skip' ELSE 'load' END AS action,
  f.delivered_at, f.lines
FROM f LEFT JOIN st ON st.key = 'itr_cia_aberta_' || CAST(f.year AS VARCHAR) || '.zip'"""

MATCH_CTES = f"""{CONSOLIDATED_CTES},
reg AS (SELECT ticker, {sql_trim('tax_id')} AS tax_id, {sql_trim('company_name')} AS company_name, regulator_code FROM company_registry),
kinds AS (SELECT DISTINCT statement FROM c),
t1 AS (SELECT DISTINCT reg.ticker, c.statement FROM reg JOIN c ON c.cnpj_cia = reg.tax_id),
t2 AS (SELECT DISTINCT reg.ticker, c.statement FROM reg JOIN c ON c.denom_cia = reg.company_name),
t3 AS (SELECT DISTINCT reg.ticker, c.statement FROM reg JOIN c ON c.cd_cvm = reg.regulator_code),
tier AS (SELECT reg.*, k.statement,
    CASE WHEN t1.ticker IS NOT NULL THEN 'tax_id' WHEN t2.ticker IS NOT NULL THEN 'name' WHEN t3.ticker IS NOT NULL THEN 'code' END AS matched_by
  FROM reg CROSS JOIN kinds k
  LEFT JOIN t1 ON t1.ticker = reg.ticker AND t1.statement = k.statement
  LEFT JOIN t2 ON t2.ticker = reg.ticker AND t2.statement = k.statement
  LEFT JOIN t3 ON t3.ticker = reg.ticker AND t3.statement = k.statement),
taken AS (SELECT tier.ticker, tier.statement, tier.matched_by, c.source_file, c.line_no, c.year, c.cnpj_cia, c.amount
  FROM tier JOIN c ON c.statement = tier.statement AND (
       (tier.matched_by = 'tax_id' AND c.cnpj_cia = tier.tax_id)
    OR (tier.matched_by = 'name' AND c.denom_cia = tier.company_name)
    OR (tier.matched_by = 'code' AND c.cd_cvm = tier.regulator_code)))"""

STATEMENT_SPLIT_BY_TICKER_SQL = f"""WITH {MATCH_CTES}
SELECT * FROM taken"""

TICKER_FILING_MATCH_SQL = f"""WITH {MATCH_CTES},
cnt AS (SELECT ticker, statement, count(*) AS lines, count(DISTINCT cnpj_cia) AS companies FROM taken GROUP BY ALL)
SELECT tier.ticker, tier.statement, matched_by, coalesce(cnt.lines, 0) AS lines, coalesce(cnt.companies, 0) AS companies
FROM tier LEFT JOIN cnt ON cnt.ticker = tier.ticker AND cnt.statement = tier.statement"""

UNMATCHED_REGISTRY_TICKERS_SQL = f"""WITH {MATCH_CTES}
SELECT ticker, list_sort(list(statement)) AS statements, count(*) AS n_unmatched,
  (SELECT count(*) FROM kinds) AS n_statements
FROM tier WHERE matched_by IS NULL GROUP BY ticker"""

STATEMENT_AMOUNT_PIVOT_SQL = f"""WITH {MATCH_CTES},
v AS (SELECT t.ticker, c.*, coalesce(c.versao, 0) AS v FROM taken t JOIN c ON t.source_file = c.source_file AND t.line_no = c.line_no
  WHERE c.ordem_exerc = 'ÚLTIMO' AND c.dt_refer IS NOT NULL AND c.cd_conta IS NOT NULL),
m AS (SELECT *, max(v) OVER (PARTITION BY ticker, statement, dt_refer) AS filed FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, statement, cd_conta, dt_refer
  ORDER BY dt_ini_exerc NULLS LAST, source_file, line_no) AS rn FROM m WHERE v = filed)
SELECT ticker, statement, cd_conta, dt_refer, versao, escala_moeda, amount FROM r WHERE rn = 1"""

STATEMENT_QUARTER_AMOUNTS_SQL = f"""WITH p AS ({STATEMENT_AMOUNT_PIVOT_SQL}),
y AS (SELECT ticker, statement, cd_conta, dt_refer, CAST(amount AS DECIMAL(38,10)) * CASE escala_moeda WHEN 'MIL' THEN 1000 WHEN 'UNIDADE' THEN 1 END AS ytd
  FROM p WHERE statement NOT LIKE 'BPA%' AND statement NOT LIKE 'BPP%' AND strftime(dt_refer, '%m-%d') IN ('03-31', '06-30', '09-30')),
q AS (SELECT y.*, CASE WHEN month(y.dt_refer) = 3 THEN y.ytd ELSE y.ytd - b.ytd END AS quarter
  FROM y LEFT JOIN y b ON b.ticker = y.ticker AND b.statement = y.statement AND b.cd_conta = y.cd_conta
    AND year(b.dt_refer) = year(y.dt_refer) AND month(b.dt_refer) = month(y.dt_refer) - 3)
SELECT q.ticker, q.statement, q.cd_conta, q.dt_refer, q.ytd AS ytd_amount, q.quarter AS quarter_amount, b.quarter AS year_before
FROM q LEFT JOIN q b ON b.ticker = q.ticker AND b.statement = q.statement AND b.cd_conta = q.cd_conta
  AND year(b.dt_refer) = year(q.dt_refer) - 1 AND month(b.dt_refer) = month(q.dt_refer)"""

ALL_CONSOLIDATED_CTES = CONSOLIDATED_CTES.replace("FROM l)", "FROM statement_lines)")

_FACT = ", ".join(ST.FACT)
STATEMENT_DELIVERY_CHANGES_SQL = f"""WITH {ALL_CONSOLIDATED_CTES},
d AS (SELECT *, lag(delivered_at) OVER (PARTITION BY source_file ORDER BY delivered_at) AS previous_at
  FROM (SELECT DISTINCT source_file, delivered_at FROM c) t),
a AS (SELECT source_file, delivered_at, {_FACT}, list_sort(list(amount), 'ASC', 'NULLS FIRST') AS amounts FROM c GROUP BY ALL),
n AS (SELECT d.previous_at, a.* FROM a JOIN d ON a.source_file = d.source_file AND a.delivered_at = d.delivered_at WHERE d.previous_at IS NOT NULL),
o AS (SELECT d.previous_at, a.* REPLACE (d.delivered_at AS delivered_at) FROM a JOIN d ON a.source_file = d.source_file AND a.delivered_at = d.previous_at),
u AS (SELECT *, true AS is_new FROM n UNION ALL SELECT *, false FROM o),
g AS (SELECT source_file, delivered_at, previous_at, {_FACT}, any_value(amounts) FILTER (WHERE NOT is_new) AS old, any_value(amounts) FILTER (WHERE is_new) AS new
  FROM u GROUP BY ALL)
SELECT source_file, delivered_at, previous_at, {_FACT},
  CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
  coalesce(old, []) AS old_amounts, coalesce(new, []) AS new_amounts
FROM g WHERE old IS DISTINCT FROM new"""

STATEMENT_RESTART_PLAN_SQL = f"""WITH st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stage, step, key
    ORDER BY ts DESC, coalesce(status = 'failed', false) DESC, run_id DESC, status DESC NULLS LAST, failure_point DESC NULLS LAST) AS rn
  FROM load_audit WHERE pipeline = 'quarterly_statements') t WHERE rn = 1),
d AS (SELECT greatest(2011, coalesce(year(greatest((SELECT max(modification_time) FROM landed_files), (SELECT max(ts) FROM load_audit))), year(current_date))) AS last),
z AS (SELECT s.stage, s.step, 'itr_cia_aberta_' || y.year || '.zip' AS key, y.year >= d.last - 1 AS newest
  FROM (VALUES ('extract', 'download_zip'), ('extract_zip', 'extract_zip')) s(stage, step), d, LATERAL (SELECT unnest(range(2011, d.last + 1)) AS year) y),
p AS (SELECT DISTINCT 'transform_2/' || left(ticker, 4) AS step, left(ticker, 4) || '_itr_cia_aberta_' || k.kind AS key
  FROM company_registry, (SELECT unnest({list(STATEMENT_KINDS)}) AS kind) k WHERE ticker IS NOT NULL),
i AS (SELECT *, EXISTS (SELECT 1 FROM landed_files l WHERE ends_with(l.path, '/' || z.key)) AS there FROM z UNION ALL
  SELECT 'processed', step, key, false, EXISTS (SELECT 1 FROM processed_files f WHERE f.path = 'processed/cvm/' || p.step || '/' || p.key || '.csv') FROM p),
r AS (SELECT i.stage, i.step, i.key, CASE WHEN newest THEN 'newest' WHEN st.rn IS NULL THEN 'no_record'
    WHEN st.status IS DISTINCT FROM 'successful' OR st.failure_point IS NOT NULL THEN 'not_successful' WHEN NOT there THEN 'file_missing' END AS reason,
    st.status AS last_status, st.ts AS last_ts
  FROM i LEFT JOIN st ON st.stage = i.stage AND st.step = i.step AND st.key = i.key)
SELECT * FROM r WHERE reason IS NOT NULL"""
