"""DuckDB statements of what the jobs return, at the default audit time 2024-06-01 00:00:00.

Each constant restates one job's result independently of Spark, over views
named after the tables (web_events, event_batches, qa_results); tests run both
and compare the rows. Loose text equality (Unicode root collation at primary
strength) is written as ``lower(strip_accents(nfc_normalize(x)))``, which
groups the tables' values exactly as Spark's ``UNICODE_CI_AI`` does.
"""

from __future__ import annotations


def L(x: str) -> str:
    return f"lower(strip_accents(nfc_normalize({x})))"


CUTOFF = "TIMESTAMP '2024-06-02 00:00:00'"
AS_OF = "TIMESTAMP '2024-06-01 00:00:00'"
PURCHASE = f"coalesce({L('event_name')} = 'purchase', false)"
PAGE_VIEW = f"coalesce({L('event_name')} = 'page_view', false)"
VALID_NAME = f"coalesce({L('event_name')} IN ('page_view', 'add_to_cart', 'begin_checkout', 'purchase'), false)"
VALID_CURRENCY = f"coalesce({L('currency')} IN ('brl', 'usd', 'eur'), false)"
HTTP = (f"coalesce(starts_with({L('page_location')}, 'http://') "
        f"OR starts_with({L('page_location')}, 'https://'), false)")

GATE = f"""coalesce(session_id IS NOT NULL AND event_ts <= {CUTOFF} AND {VALID_NAME}
  AND {L("coalesce(source_medium, '(null)')")} <> '(null)' AND {HTTP}
  AND (NOT {PURCHASE} OR (coalesce(transaction_id, '') <> '' AND coalesce(value > 0, false)
       AND {VALID_CURRENCY} AND coalesce(items > 0, false))), false)"""

# (position, name, severity, flag, sample fields, sample order) of the ten row checks.
ROW_CHECKS = [
    (1, "NULL_source_medium", "MEDIUM", "source_medium IS NULL", ["id", "event_id", "event_name"], "id DESC"),
    (2, "FUTURE_events", "HIGH", f"coalesce(event_ts > {CUTOFF}, false)", ["id", "event_id", "event_ts"],
     "event_ts DESC, id DESC"),
    (3, "INVALID_event_name", "MEDIUM", f"NOT {VALID_NAME}", ["id", "event_name"], "id DESC"),
    (5, "PURCHASE_missing_txid", "HIGH", f"{PURCHASE} AND coalesce(transaction_id, '') = ''",
     ["id", "event_id"], "id DESC"),
    (6, "PURCHASE_bad_value", "HIGH", f"{PURCHASE} AND NOT coalesce(value > 0 AND value <= 1000000, false)",
     ["id", "value"], "id DESC"),
    (7, "INVALID_currency", "MEDIUM", f"NOT {VALID_CURRENCY}", ["id", "currency"], "id DESC"),
    (8, "PURCHASE_bad_items", "MEDIUM", f"{PURCHASE} AND NOT coalesce(items > 0 AND items <= 1000, false)",
     ["id", "items"], "id DESC"),
    (9, "NULL_page_location", "LOW", "page_location IS NULL", ["id"], "id DESC"),
    (10, "MALFORMED_page_location", "MEDIUM", f"page_location IS NOT NULL AND NOT {HTTP}",
     ["id", "page_location"], "id DESC"),
    (11, "NULL_session_id", "LOW", "session_id IS NULL", ["id", "event_name"], "id DESC"),
]
DUP = (4, "DUP_event_id", "HIGH")
CHECK_ORDER = sorted([(p, n, s) for p, n, s, *_ in ROW_CHECKS] + [DUP])


def _field_json(f: str) -> str:
    if f == "event_ts":
        return "strftime(event_ts, '%Y-%m-%d %H:%M:%S.%f')"
    return f


def _sample_obj(fields) -> str:
    return "CAST(json_object(" + ", ".join(f"'{f}', {_field_json(f)}" for f in fields) + ") AS VARCHAR)"


def _dup_groups(source: str) -> str:
    return f"""SELECT {L('event_id')} AS k, min(event_id) AS event_id, count(*) AS n, min(id) AS min_id
  FROM {source} WHERE event_id IS NOT NULL GROUP BY {L('event_id')} HAVING count(*) > 1"""


def _flagged(source: str) -> str:
    """Every row of ``source`` with one boolean per check (f1..f11) and ``bad``."""
    flags = ",\n    ".join(f"{flag} AS f{p}" for p, _, _, flag, _, _ in ROW_CHECKS)
    ors = " OR ".join(f"f{p}" for p, *_ in CHECK_ORDER)
    return f"""(SELECT *, ({ors}) AS bad FROM (
  SELECT s.*,
    {flags},
    coalesce(s.event_id IS NOT NULL AND g.min_id IS NOT NULL AND s.id > g.min_id, false) AS f4
  FROM {source} s LEFT JOIN ({_dup_groups(source)}) g ON {L('s.event_id')} = g.k))"""


def single_check(name: str, source: str = "web_events") -> str:
    if name == DUP[1]:
        return f"""WITH g AS ({_dup_groups(source)}),
v AS (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM g),
s AS (SELECT '[' || string_agg(CAST(json_object('event_id', event_id, 'count', n) AS VARCHAR), ', '
                    ORDER BY n DESC, event_id) || ']' AS sample_json
      FROM (SELECT * FROM g ORDER BY n DESC, event_id LIMIT 5))
SELECT 'DUP_event_id' AS check_name, 'HIGH' AS severity, CAST(0 AS BIGINT) AS threshold_violations,
  violations, CASE WHEN violations <= 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CASE WHEN violations > 0 THEN sample_json END AS sample_json
FROM v CROSS JOIN s"""
    p, n, sev, flag, fields, order = [c for c in ROW_CHECKS if c[1] == name][0]
    return f"""WITH hits AS (SELECT * FROM {source} WHERE {flag}),
v AS (SELECT CAST(count(*) AS BIGINT) AS violations FROM hits),
s AS (SELECT '[' || string_agg(obj, ', ' ORDER BY rk) || ']' AS sample_json FROM (
  SELECT {_sample_obj(fields)} AS obj, row_number() OVER (ORDER BY {order}) AS rk
  FROM hits ORDER BY {order} LIMIT 5))
SELECT '{n}' AS check_name, '{sev}' AS severity, CAST(0 AS BIGINT) AS threshold_violations,
  violations, CASE WHEN violations <= 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CASE WHEN violations > 0 THEN sample_json END AS sample_json
FROM v CROSS JOIN s"""


def _verdicts(source: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT check_name, severity, threshold_violations, violations, status FROM ({single_check(n, source)})"
        for _, n, _ in CHECK_ORDER)
    return parts


def _samples(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT check_name, sample_json FROM ({single_check(n, source)}) WHERE violations > 0"
        for _, n, _ in CHECK_ORDER)


EV = "web_events"

CHECK_VERDICTS = _verdicts(EV)
CHECK_SAMPLES = _samples(EV)

DUPLICATE_GROUPS = f"SELECT event_id, CAST(n AS BIGINT) AS count FROM ({_dup_groups(EV)})"

_NAMES = "[" + ", ".join(f"CASE WHEN f{p} THEN '{n}' END" for p, n, _ in CHECK_ORDER) + "]"

EVENT_VIOLATIONS = f"""SELECT id, check_name FROM (
  SELECT id, unnest(list_filter({_NAMES}, lambda x: x IS NOT NULL)) AS check_name FROM {_flagged(EV)} WHERE bad)"""

EVENT_FAILURES = f"""SELECT id, failed_checks, CAST(len(failed_checks) AS INTEGER) AS checks_failed FROM (
  SELECT id, list_filter({_NAMES}, lambda x: x IS NOT NULL) AS failed_checks FROM {_flagged(EV)} WHERE bad)"""

EVENT_COLS = ("id, event_id, event_ts, event_date, user_pseudo_id, session_id, event_name, source_medium, "
              "page_location, transaction_id, items, value, currency, is_mobile, user_agent, ingested_at")

EVENTS_DEDUP = f"""SELECT {EVENT_COLS} FROM web_events s
WHERE s.event_id IS NULL OR s.id = (SELECT min(id) FROM web_events t
  WHERE t.event_id IS NOT NULL AND {L('t.event_id')} = {L('s.event_id')})"""

CHECK_SUITE_BY_DAY = f"""WITH f AS {_flagged(EV)},
d AS (SELECT DISTINCT event_date FROM web_events),
c AS (SELECT * FROM (VALUES {", ".join(f"({p}, '{n}')" for p, n, _ in CHECK_ORDER)}) t(pos, check_name))
SELECT d.event_date, c.check_name, CAST((SELECT count(*) FROM f WHERE f.event_date = d.event_date AND
  CASE c.pos {" ".join(f"WHEN {p} THEN f{p}" for p, *_ in CHECK_ORDER)} END) AS BIGINT) AS violations
FROM d CROSS JOIN c"""

CHECK_SUITE_BY_CHANNEL = f"""WITH f AS (SELECT x.*, l.label FROM {_flagged(EV)} x
  JOIN (SELECT lab_raw, min(lab_raw) OVER (PARTITION BY {L('lab_raw')}) AS label
        FROM (SELECT DISTINCT coalesce(source_medium, '(null)') AS lab_raw FROM web_events)) l
  ON coalesce(x.source_medium, '(null)') = l.lab_raw),
d AS (SELECT DISTINCT label FROM f),
c AS (SELECT * FROM (VALUES {", ".join(f"({p}, '{n}')" for p, n, _ in CHECK_ORDER)}) t(pos, check_name))
SELECT d.label AS source_medium, c.check_name, CAST((SELECT count(*) FROM f WHERE f.label = d.label AND
  CASE c.pos {" ".join(f"WHEN {p} THEN f{p}" for p, *_ in CHECK_ORDER)} END) AS BIGINT) AS violations
FROM d CROSS JOIN c"""

CHANNEL_LABEL = """SELECT id, coalesce(source_medium, '(null)') AS source_medium_label, event_id, event_ts,
  event_name, session_id, page_location, transaction_id, value, currency, items FROM web_events"""

QUALITY_GATE = f"SELECT {EVENT_COLS} FROM web_events WHERE {GATE}"


def _labels(source: str = EV) -> str:
    """Spelling of each label (null channel as (null)) and its group's smallest spelling."""
    return f"""(SELECT lab_raw, min(lab_raw) OVER (PARTITION BY {L('lab_raw')}) AS label
  FROM (SELECT DISTINCT coalesce(source_medium, '(null)') AS lab_raw FROM {source}))"""


def _labelled(source: str = EV) -> str:
    return f"""(SELECT e.*, {GATE} AS q, {PAGE_VIEW} AS pv, {PURCHASE} AS pu, l.label FROM {source} e
  JOIN {_labels(source)} l ON coalesce(e.source_medium, '(null)') = l.lab_raw)"""


def _units(num: str, den: str, mult: int, zero: bool) -> str:
    empty = "0" if zero else "NULL"
    return f"CASE WHEN {den} = 0 THEN {empty} ELSE (2 * {mult * 10000} * {num} + {den}) // (2 * {den}) END"


def _dec(units: str) -> str:
    return f"CAST(CAST({units} AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 6))"


CHANNEL_RECORD_COUNTS = f"""SELECT label AS source_medium, CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quality_records,
  CAST(count(*) AS BIGINT) AS all_records FROM {_labelled()} GROUP BY label"""

RECORD_TOTALS = f"""SELECT CAST(count(*) FILTER (WHERE {GATE}) AS BIGINT) AS quality_records,
  CAST(count(*) AS BIGINT) AS all_records FROM web_events"""

SESSION_FLAGS = f"""WITH s AS (SELECT label, session_id, bool_or(pv) AS pv_all, bool_or(pu) AS pu_all,
  bool_or(q AND pv) AS pv_q, bool_or(q AND pu) AS pu_q, bool_or(q) AS any_q
  FROM {_labelled()} WHERE session_id IS NOT NULL GROUP BY label, session_id)
SELECT 'quality' AS population, label AS source_medium, session_id, pv_q AS has_page_view, pu_q AS has_purchase
FROM s WHERE any_q
UNION ALL
SELECT 'all', label, session_id, pv_all, pu_all FROM s"""


def _conversion(population: str) -> str:
    if population == "quality":
        where, pv, pu = "q", "pv", "pu"
    else:
        where, pv, pu = "true", "pv", "pu"
    return f"""WITH s AS (SELECT label, session_id, bool_or({pv}) AS a, bool_or({pu}) AS b
  FROM {_labelled()} WHERE session_id IS NOT NULL AND {where} GROUP BY label, session_id),
labs AS (SELECT DISTINCT label FROM {_labelled()} WHERE {where} {"" if population == "quality" else "AND session_id IS NOT NULL"}),
c AS (SELECT label, count(*) FILTER (WHERE a) AS sessions, count(*) FILTER (WHERE b) AS purchases FROM s GROUP BY label)
SELECT labs.label AS source_medium, CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
  CAST(coalesce(purchases, 0) AS BIGINT) AS purchases,
  {_dec(_units('coalesce(purchases, 0)', 'coalesce(sessions, 0)', 1, True))} AS conversion_rate
FROM labs LEFT JOIN c USING (label)"""


CONVERSION_QUALITY = _conversion("quality")
CONVERSION_ALL = _conversion("all")

CHANNEL_RECORD_SHARE = f"""WITH r AS ({CHANNEL_RECORD_COUNTS}),
t AS (SELECT sum(quality_records) AS tq, sum(all_records) AS ta FROM r),
u AS (SELECT source_medium, {_units('quality_records', 'tq', 100, False)} AS qu,
             {_units('all_records', 'ta', 100, False)} AS au FROM r CROSS JOIN t)
SELECT source_medium, {_dec('qu')} AS pct_quality_records, {_dec('au')} AS pct_all_records,
  {_dec('qu - au')} AS pct_diff_quality_minus_all FROM u"""

CHANNEL_KEYS = f"SELECT DISTINCT label AS source_medium FROM {_labelled()}"


def _mart(keys: str = "", with_updated: bool = True) -> str:
    k = f"{keys}, " if keys else ""
    kj = f" AND r.{keys} = c.{keys}" if keys else ""
    tot_group = f"GROUP BY {keys}" if keys else ""
    tot_join = f"JOIN tot ON r.{keys} = tot.{keys}" if keys else "CROSS JOIN tot"
    upd = f",\n  {AS_OF} AS updated_at" if with_updated else ""
    return f"""WITH e AS {_labelled()},
sess AS (SELECT {k}label, session_id, bool_or(pv) AS pv_all, bool_or(pu) AS pu_all,
  bool_or(q AND pv) AS pv_q, bool_or(q AND pu) AS pu_q FROM e WHERE session_id IS NOT NULL
  GROUP BY {k}label, session_id),
recs AS (SELECT {k}label, count(*) AS ar, count(*) FILTER (WHERE q) AS qr FROM e GROUP BY {k}label),
conv AS (SELECT {k}label, count(*) FILTER (WHERE pv_q) AS qs, count(*) FILTER (WHERE pu_q) AS qp,
  count(*) FILTER (WHERE pv_all) AS s, count(*) FILTER (WHERE pu_all) AS p FROM sess GROUP BY {k}label),
tot AS (SELECT {k}sum(ar) AS ta, sum(qr) AS tq FROM recs {tot_group}),
m AS (SELECT {"r." + keys + ", " if keys else ""}r.label, coalesce(c.qs, 0) AS qs, coalesce(c.qp, 0) AS qp,
  coalesce(c.s, 0) AS s, coalesce(c.p, 0) AS p, r.qr, r.ar, tot.ta, tot.tq
  FROM recs r LEFT JOIN conv c ON r.label = c.label{kj} {tot_join})
SELECT {k}label AS source_medium, CAST(qs AS BIGINT) AS quality_sessions, CAST(qp AS BIGINT) AS quality_purchases,
  {_dec(_units('qp', 'qs', 1, True))} AS quality_conversion_rate,
  CAST(s AS BIGINT) AS all_sessions, CAST(p AS BIGINT) AS all_purchases,
  {_dec(_units('p', 's', 1, True))} AS all_conversion_rate,
  {_dec(_units('qr', 'tq', 100, False))} AS pct_quality_records,
  {_dec(_units('ar', 'ta', 100, False))} AS pct_all_records,
  {_dec(f"({_units('qr', 'tq', 100, False)}) - ({_units('ar', 'ta', 100, False)})")} AS pct_diff_quality_minus_all,
  CAST(qr AS BIGINT) AS quality_records_by_source, CAST(ar AS BIGINT) AS all_records_by_source{upd}
FROM m"""


CHANNEL_MART = _mart()
CHANNEL_RANKING = f"""SELECT CAST(row_number() OVER (ORDER BY all_sessions DESC, source_medium) AS INTEGER) AS position, *
FROM ({CHANNEL_MART})"""
CHANNEL_MART_BY_DAY = _mart("event_date", with_updated=False)

LOG_COLS = "id, run_at, check_name, description, severity, threshold_violations, violations, status, sample_json"
SEV_RANK = "CASE severity WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 ELSE 0 END"

QA_SUMMARY = """SELECT run_at, severity, status, CAST(count(*) AS BIGINT) AS checks,
  CAST(coalesce(sum(violations), 0) AS BIGINT) AS total_violations FROM qa_results GROUP BY run_at, severity, status"""
QA_LATEST_RUN = f"SELECT {LOG_COLS} FROM qa_results WHERE run_at = (SELECT max(run_at) FROM qa_results)"
QA_LATEST_REPORT = f"""SELECT CAST(row_number() OVER (ORDER BY {SEV_RANK} DESC, violations DESC, check_name, id) AS INTEGER)
  AS position, {LOG_COLS} FROM ({QA_LATEST_RUN})"""
QA_LATEST_SUMMARY = f"""SELECT CAST(row_number() OVER (ORDER BY {SEV_RANK} DESC, CASE status WHEN 'FAIL' THEN 0 ELSE 1 END,
  status) AS INTEGER) AS position, * FROM ({QA_SUMMARY}) WHERE run_at = (SELECT max(run_at) FROM qa_results)"""
KPI_LOGGED_RESULTS = "SELECT CAST(count(DISTINCT id) AS BIGINT) AS logged_results FROM qa_results"
KPI_RECORDS = "SELECT CAST(count(DISTINCT id) AS BIGINT) AS records FROM web_events"
KPI_LOGGED_RATIO = f"""SELECT logged_results, records,
  CASE WHEN records > 0 THEN CAST(logged_results AS DOUBLE) / records END AS ratio
FROM ({KPI_LOGGED_RESULTS}) CROSS JOIN ({KPI_RECORDS})"""
CHECK_HISTORY_TREND = """SELECT id, run_at, check_name, violations,
  lag(violations) OVER w AS previous_violations, violations - lag(violations) OVER w AS violations_change
FROM qa_results WINDOW w AS (PARTITION BY check_name ORDER BY run_at, id)"""
CHECK_STATUS_CHANGES = """SELECT id, run_at, check_name, previous_status, status, violations FROM (
  SELECT *, lag(status) OVER (PARTITION BY check_name ORDER BY run_at, id) AS previous_status FROM qa_results)
WHERE previous_status IS NOT NULL AND previous_status <> status"""
QA_RUN_COMPLETENESS = """SELECT run_at, CAST(count(*) AS BIGINT) AS log_rows,
  CAST(count(DISTINCT check_name) AS BIGINT) AS distinct_checks,
  CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed,
  CAST(coalesce(sum(violations), 0) AS BIGINT) AS total_violations,
  count(*) = 11 AND count(DISTINCT check_name) = 11 AS complete
FROM qa_results GROUP BY run_at"""

QUALITY_OVERVIEW = f"""SELECT CAST(count(*) AS BIGINT) AS total_events, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_events,
  {_dec(_units('count(*) FILTER (WHERE bad)', 'count(*)', 100, False))} AS pct_bad FROM {_flagged(EV)}"""

CALENDAR = """SELECT CAST(d AS DATE) AS calendar_date, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS d FROM web_events
      HAVING count(*) > 0)"""

QUALITY_BY_DAY = f"""WITH c AS ({CALENDAR}),
f AS (SELECT event_date, count(*) AS t, count(*) FILTER (WHERE bad) AS b FROM {_flagged(EV)} GROUP BY event_date)
SELECT c.calendar_date AS event_date, CAST(coalesce(t, 0) AS BIGINT) AS total_events,
  CAST(coalesce(b, 0) AS BIGINT) AS bad_events, {_dec(_units('coalesce(b, 0)', 'coalesce(t, 0)', 100, False))} AS pct_bad
FROM c LEFT JOIN f ON c.calendar_date = f.event_date"""


def _quality_by(keys: str) -> str:
    return f"""WITH f AS (SELECT x.*, l.label FROM {_flagged(EV)} x JOIN {_labels()} l
  ON coalesce(x.source_medium, '(null)') = l.lab_raw)
SELECT {keys}, CAST(count(*) AS BIGINT) AS total_events, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_events,
  {_dec(_units('count(*) FILTER (WHERE bad)', 'count(*)', 100, False))} AS pct_bad
FROM f GROUP BY ALL"""


QUALITY_BY_CHANNEL = _quality_by("label AS source_medium")
QUALITY_BY_DAY_CHANNEL = _quality_by("event_date, label AS source_medium")

_STEPS = ("page_view", "add_to_cart", "begin_checkout", "purchase")
_STEP_FLAGS = ", ".join(f"coalesce({L('event_name')} = '{n}', false) AS s{i}" for i, n in enumerate(_STEPS))


def _funnel_rows(population: str, total: str, prefix: str) -> str:
    steps = ", ".join(f"CAST({prefix}{i} AS BIGINT) AS {n}_sessions" for i, n in enumerate(_STEPS))
    return f"SELECT '{population}' AS population, label AS source_medium, CAST({total} AS BIGINT) AS sessions, {steps} FROM c"


SESSION_FUNNEL_BY_CHANNEL = f"""WITH e AS (SELECT x.*, {_STEP_FLAGS} FROM {_labelled()} x WHERE session_id IS NOT NULL),
s AS (SELECT label, session_id, bool_or(q) AS any_q,
  {", ".join(f"bool_or(s{i}) AS a{i}, bool_or(q AND s{i}) AS q{i}" for i in range(len(_STEPS)))}
  FROM e GROUP BY label, session_id),
c AS (SELECT label, count(*) AS n_all, count(*) FILTER (WHERE any_q) AS n_q,
  {", ".join(f"count(*) FILTER (WHERE a{i}) AS a{i}, count(*) FILTER (WHERE q{i}) AS q{i}" for i in range(len(_STEPS)))}
  FROM s GROUP BY label)
{_funnel_rows("quality", "n_q", "q")} WHERE n_q > 0
UNION ALL {_funnel_rows("all", "n_all", "a")}"""

INGESTION_DELAY_BY_DAY = """WITH d AS (SELECT event_date, epoch_us(ingested_at) - epoch_us(event_ts) AS us FROM web_events),
c AS (SELECT * FROM (VALUES ('early', NULL, 0), ('under_1m', 0, 60), ('1m_to_1h', 60, 3600),
  ('1h_to_1d', 3600, 86400), ('1d_to_7d', 86400, 604800), ('over_7d', 604800, NULL)) t(delay_class, lo, hi))
SELECT dd.event_date, c.delay_class, CAST(c.lo AS BIGINT) AS lower_seconds, CAST(c.hi AS BIGINT) AS upper_seconds,
  CAST(count(d.us) AS BIGINT) AS events
FROM (SELECT DISTINCT event_date FROM web_events) dd CROSS JOIN c
LEFT JOIN d ON d.event_date = dd.event_date AND (c.lo IS NULL OR d.us >= CAST(c.lo AS BIGINT) * 1000000)
  AND (c.hi IS NULL OR d.us < CAST(c.hi AS BIGINT) * 1000000)
GROUP BY dd.event_date, c.delay_class, c.lo, c.hi"""

# Final contents of the streaming jobs' tables once every row has arrived.
STREAM_CHECK_VERDICTS = CHECK_VERDICTS

STREAM_QUALITY_BY_DAY = f"SELECT * FROM ({QUALITY_BY_DAY}) WHERE total_events > 0"

STREAM_DUPLICATE_ALERTS = f"""SELECT s.id, s.event_id, g.min_id AS original_id
FROM web_events s JOIN ({_dup_groups(EV)}) g ON {L('s.event_id')} = g.k WHERE s.id > g.min_id"""

STREAM_FUTURE_ALERTS = """SELECT id, event_id, event_ts, ingested_at,
  CAST(floor((epoch_us(event_ts) - epoch_us(ingested_at)) / 1000000) AS BIGINT) AS ahead_seconds
FROM web_events WHERE event_ts > ingested_at + INTERVAL 24 HOUR"""

FINANCIAL_IMPACT = f"""WITH f AS (SELECT * FROM {_flagged(EV)} WHERE {PURCHASE}),
cur AS (SELECT c, min(c) OVER (PARTITION BY {L('c')}) AS g FROM (SELECT DISTINCT currency AS c FROM f WHERE currency IS NOT NULL)),
p AS (SELECT f.*, cur.g, coalesce(value > 0 AND value <= 1000000, false) AS ok FROM f LEFT JOIN cur ON f.currency = cur.c)
SELECT g AS currency, CAST(count(*) AS BIGINT) AS purchases,
  CAST(coalesce(sum(value) FILTER (WHERE ok), 0) AS DECIMAL(20, 2)) AS purchase_value,
  CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_purchases,
  CAST(coalesce(sum(value) FILTER (WHERE ok AND bad), 0) AS DECIMAL(20, 2)) AS bad_purchase_value
FROM p GROUP BY g"""

_VALUE_TEXT = "trim(value, ' ')"
_VALUE_BLANK = f"(value IS NULL OR {_VALUE_TEXT} = '')"
_VALUE_OK = (f"({_VALUE_BLANK} OR (regexp_full_match({_VALUE_TEXT}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
             f"AND abs(TRY_CAST({_VALUE_TEXT} AS DECIMAL(38, 2))) < 100000000))")


def _too_long(c: str, n: int) -> str:
    return f"coalesce(length({c}) > {n}, false)"


_REASON = f"""CASE
  WHEN {_too_long('event_id', 64)} THEN 'event_id'
  WHEN event_ts IS NULL THEN 'event_ts'
  WHEN user_pseudo_id IS NULL OR {_too_long('user_pseudo_id', 64)} THEN 'user_pseudo_id'
  WHEN event_name IS NULL OR {_too_long('event_name', 64)} THEN 'event_name'
  WHEN {_too_long('source_medium', 128)} THEN 'source_medium'
  WHEN {_too_long('page_location', 512)} THEN 'page_location'
  WHEN {_too_long('transaction_id', 64)} THEN 'transaction_id'
  WHEN NOT {_VALUE_OK} THEN 'value'
  WHEN {_too_long('currency', 10)} THEN 'currency'
  WHEN {_too_long('user_agent', 255)} THEN 'user_agent'
END"""

CONFORMED_COLS = ("batch_id, line_no, event_id, event_ts, event_date, user_pseudo_id, session_id, event_name, "
                  "source_medium, page_location, transaction_id, items, value, currency, is_mobile, user_agent, "
                  "ingested_at")

EVENTS_CONFORM = f"""SELECT batch_id, line_no, event_id, event_ts,
  coalesce(event_date, CAST(event_ts AS DATE)) AS event_date, user_pseudo_id, session_id, event_name,
  source_medium, page_location, transaction_id, items,
  CASE WHEN {_VALUE_OK} AND NOT {_VALUE_BLANK} THEN CAST({_VALUE_TEXT} AS DECIMAL(10, 2)) END AS value,
  currency, coalesce(is_mobile, false) AS is_mobile, user_agent, {AS_OF} AS ingested_at,
  {_REASON} AS reject_reason
FROM event_batches"""

_ACCEPTED = f"""(SELECT * FROM (
  SELECT c.*, b.received_at, row_number() OVER (PARTITION BY c.batch_id, c.line_no) AS copy
  FROM ({EVENTS_CONFORM}) c JOIN (SELECT DISTINCT batch_id, line_no, received_at FROM event_batches) b
  USING (batch_id, line_no) WHERE c.reject_reason IS NULL) WHERE copy = 1)"""

EVENTS_LOAD = f"""SELECT batch_id, line_no,
  CAST((SELECT coalesce(max(id), 0) FROM web_events) + row_number() OVER (ORDER BY received_at, batch_id, line_no) AS BIGINT) AS id,
  event_id, event_ts, event_date, user_pseudo_id, session_id, event_name, source_medium, page_location,
  transaction_id, items, value, currency, is_mobile, user_agent, ingested_at
FROM {_ACCEPTED}"""

BATCH_REJECT_SUMMARY = f"""WITH r AS (SELECT batch_id, max(received_at) AS received_at, count(*) AS lines,
  count(DISTINCT line_no) AS dl FROM event_batches GROUP BY batch_id),
l AS (SELECT batch_id, line_no, bool_or(reject_reason IS NOT NULL) AS rej FROM ({EVENTS_CONFORM}) GROUP BY ALL),
a AS (SELECT batch_id, count(*) FILTER (WHERE NOT rej) AS accepted, count(*) FILTER (WHERE rej) AS rejected
  FROM l GROUP BY batch_id)
SELECT batch_id, received_at, CAST(lines AS BIGINT) AS lines, CAST(lines - dl AS BIGINT) AS repeated_lines,
  CAST(accepted AS BIGINT) AS accepted, CAST(rejected AS BIGINT) AS rejected FROM r JOIN a USING (batch_id)"""

LANDING_CHECK_VERDICTS = _verdicts(f"(SELECT *, row_number() OVER () AS id FROM {_ACCEPTED})")

QA_RESULTS_COPY = f"SELECT {LOG_COLS} FROM qa_results"

# Query name -> reference statement.
REFERENCE = {
    "check_verdicts": CHECK_VERDICTS,
    "check_samples": CHECK_SAMPLES,
    "duplicate_groups": DUPLICATE_GROUPS,
    "event_violations": EVENT_VIOLATIONS,
    "event_failures": EVENT_FAILURES,
    "events_dedup": EVENTS_DEDUP,
    "check_suite_by_day": CHECK_SUITE_BY_DAY,
    "channel_label": CHANNEL_LABEL,
    "quality_gate": QUALITY_GATE,
    "channel_record_counts": CHANNEL_RECORD_COUNTS,
    "record_totals": RECORD_TOTALS,
    "session_flags": SESSION_FLAGS,
    "conversion_quality": CONVERSION_QUALITY,
    "conversion_all": CONVERSION_ALL,
    "channel_record_share": CHANNEL_RECORD_SHARE,
    "channel_keys": CHANNEL_KEYS,
    "channel_mart": CHANNEL_MART,
    "channel_ranking": CHANNEL_RANKING,
    "channel_mart_by_day": CHANNEL_MART_BY_DAY,
    "qa_summary": QA_SUMMARY,
    "qa_latest_run": QA_LATEST_RUN,
    "qa_latest_report": QA_LATEST_REPORT,
    "qa_latest_summary": QA_LATEST_SUMMARY,
    "kpi_logged_results": KPI_LOGGED_RESULTS,
    "kpi_records": KPI_RECORDS,
    "kpi_logged_ratio": KPI_LOGGED_RATIO,
    "check_history_trend": CHECK_HISTORY_TREND,
    "check_status_changes": CHECK_STATUS_CHANGES,
    "qa_run_completeness": QA_RUN_COMPLETENESS,
    "quality_overview": QUALITY_OVERVIEW,
    "calendar": CALENDAR,
    "quality_by_day": QUALITY_BY_DAY,
    "quality_by_channel": QUALITY_BY_CHANNEL,
    "check_suite_by_channel": CHECK_SUITE_BY_CHANNEL,
    "session_funnel_by_channel": SESSION_FUNNEL_BY_CHANNEL,
    "ingestion_delay_by_day": INGESTION_DELAY_BY_DAY,
    "stream_check_verdicts": STREAM_CHECK_VERDICTS,
    "stream_quality_by_day": STREAM_QUALITY_BY_DAY,
    "stream_duplicate_alerts": STREAM_DUPLICATE_ALERTS,
    "stream_future_alerts": STREAM_FUTURE_ALERTS,
    "quality_by_day_channel": QUALITY_BY_DAY_CHANNEL,
    "financial_impact": FINANCIAL_IMPACT,
    "events_conform": EVENTS_CONFORM,
    "events_load": EVENTS_LOAD,
    "batch_reject_summary": BATCH_REJECT_SUMMARY,
    "landing_check_verdicts": LANDING_CHECK_VERDICTS,
    "csv_export": QA_RESULTS_COPY,
    "csv_import": QA_RESULTS_COPY,
}
SINGLE_CHECKS = {
    "check_null_channel": "NULL_source_medium",
    "check_future_events": "FUTURE_events",
    "check_event_name": "INVALID_event_name",
    "check_duplicate_ids": "DUP_event_id",
    "check_purchase_txid": "PURCHASE_missing_txid",
    "check_purchase_value": "PURCHASE_bad_value",
    "check_currency": "INVALID_currency",
    "check_purchase_items": "PURCHASE_bad_items",
    "check_null_url": "NULL_page_location",
    "check_malformed_url": "MALFORMED_page_location",
    "check_null_session": "NULL_session_id",
}
for _q, _c in SINGLE_CHECKS.items():
    REFERENCE[_q] = single_check(_c)
