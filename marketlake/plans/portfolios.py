"""Index portfolio jobs: tag, validate and parse landed files; coverage, restart plan and audit state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import safe_div
from marketlake.operators import audit as A
from marketlake.operators import portfolios as PF
from marketlake.plans.prices import CURRENT_BARS_CTE, SERIES_CTES, load_current, load_series
from marketlake.sources.tables import (
    INDEX_CATALOG,
    LANDED_FILES,
    LOAD_AUDIT,
    LOADED_FILES,
    PROCESSED_FILES,
    read_table,
)


def _files(spark: SparkSession, base: str) -> DataFrame:
    return PF.portfolio_files(read_table(spark, base, LANDED_FILES))


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, INDEX_CATALOG)


def _tagged(spark: SparkSession, base: str) -> DataFrame:
    files = _files(spark, base)
    tags = PF.tag_files(files, _catalog(spark, base))
    return files.join(tags, "path")


def tag_index_files(spark: SparkSession, base: str) -> DataFrame:
    """Each portfolio file whose name carries catalog codes, with the first code in list order."""
    return PF.tag_files(_files(spark, base), _catalog(spark, base)).select("path", "index_code", "matched_codes")


def validate_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Classify each landed portfolio file as failed, valid or unverified."""
    return PF.validate_files(_files(spark, base), _catalog(spark, base))


def latest_landed_file(spark: SparkSession, base: str) -> DataFrame:
    """Per index, the most recently modified portfolio file and its extension."""
    return PF.latest_file(_tagged(spark, base))


def _latest_usable(spark: SparkSession, base: str) -> DataFrame:
    usable = _tagged(spark, base).filter((F.col("length") > 0) & F.col("name").endswith(".csv"))
    latest = usable.groupBy("index_code").agg(
        F.max_by("path", F.struct("modification_time", "path")).alias("path")
    )
    return usable.join(latest, ["index_code", "path"])


def index_portfolio_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed constituents of each index's latest usable portfolio file."""
    chosen = _latest_usable(spark, base)
    lines = PF.file_lines(chosen)
    rows = PF.constituents(lines)
    return rows.join(chosen.select("path", "index_code"), "path").select(
        "index_code",
        "code",
        "name",
        "share_type",
        "theoretical_qty",
        "weight_pct",
        F.col("path").alias("source_path"),
    )


def index_rebalance_history(spark: SparkSession, base: str) -> DataFrame:
    """Constituents that entered, left or changed weight from one landed portfolio file of an index to the next."""
    files = _tagged(spark, base).filter((F.col("length") > 0) & F.col("name").endswith(".csv"))
    return PF.portfolio_changes(files.select("path", "index_code", "modification_time"), PF.constituents(PF.file_lines(files)))


def changed_file_reload(spark: SparkSession, base: str) -> DataFrame:
    """Landed files that are new, failed before or changed since their last load, each with the reason."""
    return A.files_to_load(read_table(spark, base, LANDED_FILES), read_table(spark, base, LOADED_FILES))


def audit_contract_violations(spark: SparkSession, base: str) -> DataFrame:
    """Audit records whose status or failure point breaks the rules that a restart relies on."""
    return A.contract_violations(read_table(spark, base, LOAD_AUDIT))


def index_portfolio_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines of landed portfolio files that do not parse as constituent rows."""
    files = _files(spark, base).filter(F.col("path").endswith(".csv") & (F.col("length") > 0))
    return PF.rejects(PF.file_lines(files))


def index_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Which expected indices have a usable landed file and a processed output."""
    return PF.coverage(_catalog(spark, base), _tagged(spark, base), read_table(spark, base, PROCESSED_FILES))


def index_member_bars(spark: SparkSession, base: str) -> DataFrame:
    """Current bars of the constituents of each index's latest loaded portfolio."""
    members = index_portfolio_load(spark, base).select(
        "index_code", "code", F.concat(F.col("code"), F.lit(".SA")).alias("ticker"), "weight_pct"
    )
    bars = load_current(spark, base, columns=["close"]).select("ticker", "trade_date", "close")
    return bars.join(members, "ticker").select(
        "index_code", "code", "ticker", "trade_date", "close", "weight_pct"
    )


def index_member_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per index and date, constituents' weights scaled to the constituents that have a bar that day."""
    members = index_portfolio_load(spark, base).filter(F.col("weight_pct").isNotNull())
    members = members.select("index_code", "code", "weight_pct", F.concat("code", F.lit(".SA")).alias("ticker"))
    rows = load_current(spark, base, columns=["close"]).select("ticker", "trade_date").join(members, "ticker")
    total = F.sum(F.col("weight_pct").cast("double")).over(Window.partitionBy("index_code", "trade_date"))
    scaled = F.when(total != 0, 100 * F.col("weight_pct").cast("double") / total)
    return rows.select("index_code", "trade_date", "code", "weight_pct", scaled.alias("day_weight_pct"))


def index_constituent_returns(spark: SparkSession, base: str) -> DataFrame:
    """Each index's daily return and level from the weights and returns of its constituents."""
    members = index_portfolio_load(spark, base).select(
        "index_code", F.concat("code", F.lit(".SA")).alias("ticker"), F.col("weight_pct").cast("double").alias("weight")
    )
    rows = load_series(spark, base).join(members, "ticker").where(F.col("weight").isNotNull() & F.col("ret").isNotNull())
    daily = rows.groupBy("index_code", "trade_date").agg(
        F.count(F.lit(1)).alias("members"), F.sum("weight").alias("covered_pct"), F.sum(F.col("weight") * F.col("ret")).alias("_sum")
    )
    daily = daily.withColumn("ret", safe_div(F.col("_sum"), F.col("covered_pct"))).drop("_sum")
    so_far = Window.partitionBy("index_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", 100 * F.product(1 + F.coalesce("ret", F.lit(0.0))).over(so_far))


def load_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Every load run: when it ran, how long, how many rows it wrote and what failed."""
    return A.run_report(read_table(spark, base, LOAD_AUDIT))


def load_restart_plan(spark: SparkSession, base: str) -> DataFrame:
    """Index downloads still to run after a stop, each with the reason."""
    expected = _catalog(spark, base).select(
        F.col("index_code").alias("key"),
        F.concat(F.lit(PF.PROCESSED_PREFIX), F.col("index_code"), F.lit(".csv")).alias("output_path"),
    )
    state = A.latest_by_key(read_table(spark, base, LOAD_AUDIT), "index_portfolios", "extract", "download")
    plan = A.restart_plan(expected, state, read_table(spark, base, PROCESSED_FILES))
    return plan.select(F.col("key").alias("index_code"), "reason", "last_status", "last_ts")


def audit_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest checkpoint record of every audited key with record and run counts."""
    return A.current_state(read_table(spark, base, LOAD_AUDIT))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB).


def latin1_sql(blob: str) -> str:
    """ISO-8859-1 bytes to text in DuckDB SQL (each byte is the code point of its character)."""
    return (
        f"array_to_string(list_transform(range(0, length(hex({blob})), 2), "
        f"lambda i: chr(CAST(('0x' || substr(hex({blob}), i + 1, 2)) AS INTEGER))), '')"
    )


FILES_CTES = r"""pf AS (SELECT path, modification_time, length, content, regexp_extract(path, '([^/]*)$', 1) AS name
  FROM landed_files WHERE starts_with(path, 'landing/b3/')),
hits AS (SELECT DISTINCT pf.path, c.index_code, c.list_position FROM pf JOIN index_catalog c ON contains(pf.name, c.index_code)),
tags AS (SELECT path, arg_min(index_code, list_position) AS index_code, count(DISTINCT index_code) AS matched_codes
  FROM hits GROUP BY path),
tf AS (SELECT pf.*, tags.index_code FROM pf JOIN tags ON pf.path = tags.path)"""

TAG_INDEX_FILES_SQL = f"""WITH {FILES_CTES}
SELECT path, index_code, matched_codes FROM tags"""

VALIDATE_LANDED_FILES_SQL = f"""WITH {FILES_CTES},
cc AS (SELECT pf.path, arg_min(c.index_code, c.list_position) AS ccode FROM pf JOIN index_catalog c
        ON contains(lower({latin1_sql('pf.content')}), lower(c.index_code)) WHERE pf.length > 0 GROUP BY pf.path)
SELECT pf.path,
  CASE WHEN pf.length = 0 THEN NULL WHEN tags.index_code IS NOT NULL THEN tags.index_code ELSE cc.ccode END AS index_code,
  CASE WHEN pf.length = 0 THEN 'failed' WHEN tags.index_code IS NOT NULL OR cc.ccode IS NOT NULL THEN 'valid' ELSE 'unverified' END AS status,
  CASE WHEN pf.length = 0 THEN 'empty' WHEN tags.index_code IS NOT NULL THEN 'name' WHEN cc.ccode IS NOT NULL THEN 'content' ELSE 'no_code' END AS reason
FROM pf LEFT JOIN tags ON pf.path = tags.path LEFT JOIN cc ON pf.path = cc.path"""

LATEST_LANDED_FILE_SQL = f"""WITH {FILES_CTES},
r AS (SELECT *, row_number() OVER (PARTITION BY index_code ORDER BY modification_time DESC, path DESC) AS rn FROM tf)
SELECT index_code, path, modification_time, length,
  CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '\\.([^.]*)$', 1)) ELSE '' END AS extension
FROM r WHERE rn = 1"""

COVERAGE_SQL_CTE = """cov AS (SELECT c.index_code,
    EXISTS (SELECT 1 FROM tf WHERE tf.index_code = c.index_code AND tf.length > 0) AS has_raw,
    EXISTS (SELECT 1 FROM processed_files p WHERE p.path = 'processed/b3/transform_1/' || c.index_code || '.csv') AS has_output
  FROM index_catalog c)"""

INDEX_COVERAGE_REPORT_SQL = f"""WITH {FILES_CTES},
{COVERAGE_SQL_CTE}
SELECT index_code, has_raw, has_output,
  (SELECT count(*) FROM cov WHERE has_raw) AS found, (SELECT count(*) FROM cov) AS total,
  (SELECT coalesce(list_sort(list(index_code) FILTER (WHERE NOT has_raw)), []) FROM cov) AS missing
FROM cov"""

LINES_CTES = r"""lf AS (SELECT pf.path, pf.index_code, """ + latin1_sql("content") + r""" AS txt FROM {src} pf),
la AS (SELECT path, index_code, CASE WHEN length(txt) = 0 THEN [] ELSE string_split_regex(regexp_replace(txt, '\r?\n$', ''), '\r?\n') END AS arr FROM lf),
ln AS (SELECT path, index_code, len(arr) AS n_lines, generate_subscripts(arr, 1) AS line_no, unnest(arr) AS line FROM la),
body AS (SELECT *, string_split(line, ';') AS f FROM ln WHERE line_no > 2 AND line_no <= n_lines - 2)"""

LATEST_USABLE_CTE = r"""lu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY index_code ORDER BY modification_time DESC, path DESC) AS rn
  FROM tf WHERE length > 0 AND ends_with(name, '.csv')) t WHERE rn = 1)"""

INDEX_PORTFOLIO_LOAD_SQL = f"""WITH {FILES_CTES},
{LATEST_USABLE_CTE},
{LINES_CTES.format(src='lu')},
acc AS (SELECT * FROM body WHERE len(f) = 5 OR (len(f) = 6 AND f[6] = '')),
typed AS (SELECT path, index_code, line_no,
    regexp_replace(f[1], '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS code,
    regexp_replace(f[2], '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS name,
    regexp_replace(f[3], '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS share_type,
    TRY_CAST(replace(f[4], '.', '') AS BIGINT) AS theoretical_qty,
    TRY_CAST(replace(f[5], ',', '.') AS DECIMAL(9,3)) AS weight_pct FROM acc),
firsts AS (SELECT *, row_number() OVER (PARTITION BY path, code ORDER BY line_no) AS k FROM typed)
SELECT index_code, code, name, share_type, theoretical_qty, weight_pct, path AS source_path FROM firsts WHERE k = 1"""

INDEX_PORTFOLIO_REJECTS_SQL = f"""WITH pf AS (SELECT path, content, NULL AS index_code FROM landed_files
  WHERE starts_with(path, 'landing/b3/') AND ends_with(path, '.csv') AND length > 0),
{LINES_CTES.format(src='pf')}
SELECT path, CAST(line_no AS BIGINT) AS line_no, line,
  CASE WHEN NOT (len(f) = 5 OR (len(f) = 6 AND f[6] = '')) THEN 'fields' ELSE 'number' END AS reason
FROM body
WHERE NOT (len(f) = 5 OR (len(f) = 6 AND f[6] = ''))
   OR TRY_CAST(replace(f[4], '.', '') AS BIGINT) IS NULL OR TRY_CAST(replace(f[5], ',', '.') AS DOUBLE) IS NULL"""

INDEX_MEMBER_BARS_SQL = f"""WITH {CURRENT_BARS_CTE},
ipl AS ({INDEX_PORTFOLIO_LOAD_SQL})
SELECT index_code, code, cur.ticker, trade_date, close, weight_pct
FROM ipl JOIN cur ON cur.ticker = ipl.code || '.SA'"""

LOAD_RESTART_PLAN_SQL = """WITH st AS (SELECT key, status AS last_status, ts AS last_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, coalesce(status = 'failed', false) DESC, run_id DESC) AS rn
    FROM load_audit WHERE pipeline = 'index_portfolios' AND stage = 'extract' AND step = 'download') t WHERE rn = 1),
j AS (SELECT c.index_code, st.last_status, st.last_ts,
        EXISTS (SELECT 1 FROM processed_files p WHERE p.path = 'processed/b3/transform_1/' || c.index_code || '.csv') AS has_out
      FROM index_catalog c LEFT JOIN st ON st.key = c.index_code),
r AS (SELECT *, CASE WHEN last_ts IS NULL THEN 'no_record' WHEN last_status IS NULL THEN 'unreadable'
        WHEN last_status IN ('failed', 'no_file_detected', 'driver_error') THEN 'failed'
        WHEN last_status <> 'successful' THEN 'unknown_status'
        WHEN NOT has_out THEN 'output_missing' END AS reason FROM j)
SELECT index_code, reason, last_status, last_ts FROM r WHERE reason IS NOT NULL"""

AUDIT_CURRENT_STATE_SQL = """WITH r AS (SELECT *, row_number() OVER (PARTITION BY pipeline, stage, step, key
    ORDER BY ts DESC, coalesce(status = 'failed', false) DESC, run_id DESC, status DESC NULLS LAST, failure_point DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY pipeline, stage, step, key) AS records
  FROM load_audit),
runs AS (SELECT pipeline, stage, step, key, count(DISTINCT run_id) AS runs FROM load_audit GROUP BY ALL)
SELECT r.pipeline, r.stage, r.step, r.key, status, failure_point, run_id, ts, records, runs
FROM r JOIN runs ON r.pipeline = runs.pipeline AND r.stage = runs.stage AND r.step = runs.step AND r.key = runs.key
WHERE rn = 1"""

INDEX_MEMBER_WEIGHTS_SQL = f"""WITH pl AS ({INDEX_PORTFOLIO_LOAD_SQL}), {CURRENT_BARS_CTE}
SELECT index_code, trade_date, code, weight_pct,
  100 * weight_pct::DOUBLE / nullif(sum(weight_pct::DOUBLE) OVER (PARTITION BY index_code, trade_date), 0) AS day_weight_pct
FROM pl JOIN cur ON cur.ticker = pl.code || '.SA' WHERE weight_pct IS NOT NULL"""

INDEX_CONSTITUENT_RETURNS_SQL = f"""WITH pl AS ({INDEX_PORTFOLIO_LOAD_SQL}), {SERIES_CTES},
d AS (SELECT index_code, trade_date, count(*) AS members, sum(weight_pct::DOUBLE) AS covered_pct,
    sum(weight_pct::DOUBLE * ret) / nullif(sum(weight_pct::DOUBLE), 0) AS ret
  FROM pl JOIN ser ON ser.ticker = pl.code || '.SA' WHERE weight_pct IS NOT NULL AND ret IS NOT NULL GROUP BY ALL)
SELECT *, 100 * product(1 + coalesce(ret, 0)) OVER (PARTITION BY index_code ORDER BY trade_date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM d"""

LOAD_RUN_REPORT_SQL = r"""WITH a AS (SELECT DISTINCT * REPLACE (list_sort(map_entries(extra)) AS extra) FROM load_audit),
s AS (SELECT *, coalesce(status = 'successful', false) AS good,
    coalesce(status IN ('failed', 'no_file_detected', 'driver_error'), false) AS bad,
    list_extract(list_filter(extra, lambda e: e.key = 'rows'), 1).value AS written FROM a)
SELECT pipeline, run_id, min(ts) AS started, max(ts) AS ended, date_diff('microsecond', min(ts), max(ts)) / 1e6 AS seconds,
  count(*) AS records, count(*) FILTER (WHERE good) AS successful, count(*) FILTER (WHERE bad) AS failed,
  count(*) FILTER (WHERE NOT good AND NOT bad) AS other,
  coalesce(sum(CASE WHEN good AND regexp_full_match(written, '[0-9]{1,18}') THEN TRY_CAST(written AS BIGINT) END), 0)::BIGINT AS rows_written,
  coalesce(list_sort(list(DISTINCT failure_point) FILTER (WHERE bad AND failure_point IS NOT NULL)), []) AS failure_points
FROM s GROUP BY pipeline, run_id"""

CHANGED_FILE_RELOAD_SQL = """WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY loaded_at DESC) AS rn FROM loaded_files) t WHERE rn = 1),
j AS (SELECT l.path, CASE WHEN r.path IS NULL THEN 'new' WHEN r.status IS DISTINCT FROM 'successful' THEN 'not_successful'
    WHEN l.modification_time <> r.modification_time OR l.length <> r.length THEN 'changed' END AS reason,
  l.modification_time, l.length, r.modification_time AS previous_time, r.length AS previous_length, r.loaded_at
  FROM landed_files l LEFT JOIN r ON r.path = l.path)
SELECT * FROM j WHERE reason IS NOT NULL"""

AUDIT_CONTRACT_VIOLATIONS_SQL = f"""WITH b AS (
  SELECT *, 'status' AS rule, status AS value FROM load_audit WHERE status IS NULL OR status NOT IN {A.STATUSES}
  UNION ALL SELECT *, 'failure_point', failure_point FROM load_audit WHERE failure_point NOT IN {A.FAILURE_POINTS}
  UNION ALL SELECT *, 'unexplained', status FROM load_audit WHERE status IN {A.FAILED_STATES} AND failure_point IS NULL
  UNION ALL SELECT *, 'contradiction', failure_point FROM load_audit WHERE status = 'successful' AND failure_point IS NOT NULL)
SELECT pipeline, stage, step, rule, value, count(*) AS records, count(DISTINCT run_id) AS runs, max(ts) AS last_ts FROM b GROUP BY ALL"""

INDEX_REBALANCE_HISTORY_SQL = f"""WITH {FILES_CTES},
lu AS (SELECT * FROM tf WHERE length > 0 AND ends_with(name, '.csv')),
{LINES_CTES.format(src='lu')},
{INDEX_PORTFOLIO_LOAD_SQL[INDEX_PORTFOLIO_LOAD_SQL.index("acc AS"):INDEX_PORTFOLIO_LOAD_SQL.rindex("SELECT index_code")].rstrip()},
c AS (SELECT path, code, theoretical_qty AS qty, weight_pct AS weight FROM firsts WHERE k = 1),
f AS (SELECT index_code, path, modification_time AS changed_at, lag(path) OVER (PARTITION BY index_code ORDER BY modification_time, path) AS previous_path
  FROM lu WHERE path IN (SELECT path FROM c)),
n AS (SELECT f.*, c.code, c.qty, c.weight FROM f JOIN c ON c.path = f.path WHERE previous_path IS NOT NULL),
o AS (SELECT f.*, c.code, c.qty, c.weight FROM f JOIN c ON c.path = f.previous_path)
SELECT index_code, path, changed_at, previous_path, code,
  CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.qty AS old_qty, n.qty AS new_qty, o.weight AS old_weight_pct, n.weight AS new_weight_pct
FROM (SELECT *, true AS here FROM n) n FULL JOIN (SELECT *, true AS here FROM o) o USING (index_code, path, changed_at, previous_path, code)
WHERE n.here IS NULL OR o.here IS NULL OR n.qty IS DISTINCT FROM o.qty OR n.weight IS DISTINCT FROM o.weight"""
