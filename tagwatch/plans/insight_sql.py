"""DuckDB statements of what the jobs on timelines and outliers return, at the default audit time 2024-06-01 00:00:00."""

from __future__ import annotations

from tagwatch.plans.reference_sql import CHECK_ORDER, CUTOFF, EVENT_VIOLATIONS, GATE, L, PAGE_VIEW, PURCHASE

USER = L("user_pseudo_id")

SESSIONS_BUILD = f"""WITH e AS (SELECT min(id) AS id, * EXCLUDE (id, ingested_at) FROM web_events WHERE event_ts <= {CUTOFF}
    GROUP BY ALL),
  g AS (SELECT *, {USER} AS u, lag(event_ts) OVER (PARTITION BY {USER} ORDER BY event_ts, id) AS before FROM e),
  n AS (SELECT *, sum(CASE WHEN before IS NULL OR event_ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY u ORDER BY event_ts, id) AS session_no, min(user_pseudo_id) OVER (PARTITION BY u) AS name FROM g)
SELECT name AS user_pseudo_id, CAST(session_no AS BIGINT) AS session_no, min(event_ts) AS started_at, max(event_ts) AS ended_at,
  first(coalesce(source_medium, '(null)') ORDER BY event_ts, id) AS source_medium, first(page_location ORDER BY event_ts, id) AS landing_page,
  count(*) AS events, count(*) FILTER (WHERE {PAGE_VIEW}) AS page_views, count(*) FILTER (WHERE {PURCHASE}) AS purchases
FROM n GROUP BY name, session_no"""

_STEP = f"CASE {L('event_name')} WHEN 'page_view' THEN 0 WHEN 'add_to_cart' THEN 1 WHEN 'begin_checkout' THEN 2 WHEN 'purchase' THEN 3 END"

ORDERED_FUNNEL = f"""WITH g AS (SELECT source_medium, {L('source_medium')} AS c, {USER} AS u, event_ts AS t, {_STEP} AS step
    FROM web_events WHERE {GATE}),
  v AS (SELECT DISTINCT c, u, t FROM g WHERE step = 0),
  a AS (SELECT v.*, x.t AS ta FROM v ASOF LEFT JOIN (SELECT DISTINCT u, t FROM g WHERE step = 1) x ON v.u = x.u AND v.t < x.t),
  b AS (SELECT a.*, x.t AS tb FROM a ASOF LEFT JOIN (SELECT DISTINCT u, t FROM g WHERE step = 2) x ON a.u = x.u AND a.ta < x.t),
  p AS (SELECT b.*, x.t AS tp FROM b ASOF LEFT JOIN (SELECT DISTINCT u, t FROM g WHERE step = 3) x ON b.u = x.u AND b.tb < x.t)
SELECT (SELECT min(source_medium) FROM g WHERE g.c = p.c AND step = 0) AS source_medium, count(DISTINCT u) AS viewed,
  count(DISTINCT u) FILTER (WHERE ta <= t + INTERVAL 24 HOUR) AS carted,
  count(DISTINCT u) FILTER (WHERE tb <= t + INTERVAL 24 HOUR) AS checked_out,
  count(DISTINCT u) FILTER (WHERE tp <= t + INTERVAL 24 HOUR) AS purchased
FROM p GROUP BY p.c"""

_ACTION = ["user_pseudo_id", "event_name", "page_location", "transaction_id", "items", "value", "currency"]

DOUBLE_FIRED_EVENTS = f"""SELECT b.id, arg_max(a.id, (a.event_ts, a.id)) AS earlier_id, any_value(b.event_name) AS event_name
FROM web_events b JOIN web_events a ON a.user_pseudo_id = b.user_pseudo_id AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _ACTION)}
  AND (a.event_ts, a.id) < (b.event_ts, b.id) AND b.event_ts <= a.event_ts + INTERVAL 2 SECOND
  AND coalesce({L("a.event_id")} <> {L("b.event_id")}, true)
GROUP BY b.id"""


def _outsized(column: str) -> str:
    return f"""SELECT '{column}' AS column_name, min(v) AS value, count(*) AS events, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM (SELECT CAST({column} AS VARCHAR) AS v, ingested_at FROM web_events WHERE {column} IS NOT NULL) GROUP BY {L("v")}
HAVING count(*) * (SELECT count(DISTINCT {L(f"CAST({column} AS VARCHAR)")}) FROM web_events) > 50 * (SELECT count({column}) FROM web_events)"""


OUTSIZED_KEYS = " UNION ALL ".join(f"({_outsized(c)})" for c in ("event_id", "user_pseudo_id", "session_id"))

UNUSUAL_CHECK_DAYS = f"""WITH f AS (SELECT CAST(ingested_at AS DATE) AS stored_on, check_name, count(*) AS n
    FROM ({EVENT_VIOLATIONS}) x JOIN web_events USING (id) GROUP BY ALL),
  d AS (SELECT CAST(ingested_at AS DATE) AS stored_on, count(*) AS total FROM web_events GROUP BY 1),
  r AS (SELECT stored_on, check_name, (2000000 * coalesce(n, 0) + total) // (2 * total) AS unit
    FROM d CROSS JOIN (SELECT unnest([{", ".join(f"'{n}'" for _, n, _ in CHECK_ORDER)}]) AS check_name) LEFT JOIN f USING (stored_on, check_name)),
  m AS (SELECT check_name, dayofweek(stored_on) AS w, median(unit) AS usual FROM r GROUP BY ALL),
  o AS (SELECT *, abs(unit - usual) AS off FROM r JOIN m USING (check_name) WHERE w = dayofweek(stored_on)),
  s AS (SELECT check_name, w, median(off) AS spread FROM o GROUP BY ALL)
SELECT stored_on, check_name, CAST(unit / 10000 AS DECIMAL(18,6)) AS pct, CAST(usual / 10000 AS DECIMAL(18,6)) AS usual_pct,
  CAST(spread / 10000 AS DECIMAL(18,6)) AS spread, off > 3 * spread AS unusual
FROM o JOIN s USING (check_name, w)"""

_LINES = """(SELECT DISTINCT ON (batch_id, line_no) batch_id, coalesce(source_medium, '(null)') AS source_medium, event_name,
    CASE WHEN regexp_full_match(trim(value), '-?[0-9]+([.][0-9]{1,2})?') AND abs(CAST(trim(value) AS DOUBLE)) < 100000000
      THEN CAST(trim(value) AS DECIMAL(10,2)) END AS value FROM event_batches)"""


def _text_drift(column: str, stored: str) -> str:
    """Half the summed differences of shares over every batch and every text that occurs anywhere."""
    key = f"coalesce('=' || {L(column)}, 'null')"
    return f"""(WITH a AS (SELECT batch_id, {key} AS k, count(*) AS n FROM {_LINES} GROUP BY ALL),
    e AS (SELECT {key} AS k, count(*) AS n FROM {stored} GROUP BY ALL), k AS (SELECT k FROM a UNION SELECT k FROM e)
  SELECT b.batch_id, sum(abs(coalesce(a.n, 0) / b.n - coalesce(e.n, 0) / (SELECT sum(n) FROM e))) / 2 AS drift
  FROM (SELECT batch_id, sum(n) AS n FROM a GROUP BY 1) b CROSS JOIN k LEFT JOIN a ON a.batch_id = b.batch_id AND a.k = k.k
    LEFT JOIN e ON e.k = k.k GROUP BY b.batch_id)"""


_STORED = "(SELECT coalesce(source_medium, '(null)') AS source_medium, event_name FROM web_events)"

BATCH_DRIFT = f"""WITH l AS {_LINES}, x AS (SELECT DISTINCT value FROM (SELECT value FROM l UNION SELECT value FROM web_events) WHERE value IS NOT NULL),
  b AS (SELECT batch_id, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
  w AS (SELECT x.value, sum(count(w.id)) OVER (ORDER BY x.value) / (SELECT count(value) FROM web_events) AS share
    FROM x LEFT JOIN web_events w ON w.value = x.value GROUP BY x.value),
  v AS (SELECT i.batch_id, w.share, sum(coalesce(b.n, 0)) OVER (PARTITION BY i.batch_id ORDER BY w.value)
      / sum(coalesce(b.n, 0)) OVER (PARTITION BY i.batch_id) AS own
    FROM (SELECT DISTINCT batch_id FROM b) i CROSS JOIN w LEFT JOIN b ON b.batch_id = i.batch_id AND b.value = w.value)
SELECT t.batch_id, t.lines, c.drift AS channel_drift, n.drift AS name_drift, d.drift AS value_drift
FROM (SELECT batch_id, count(*) AS lines FROM l GROUP BY 1) t
  LEFT JOIN {_text_drift("source_medium", _STORED)} c USING (batch_id) LEFT JOIN {_text_drift("event_name", _STORED)} n USING (batch_id)
  LEFT JOIN (SELECT batch_id, max(abs(own - share)) AS drift FROM v GROUP BY 1) d USING (batch_id)"""

VISITOR_LINKS = f"""WITH RECURSIVE v AS (SELECT {USER} AS u, min(user_pseudo_id) AS name FROM web_events GROUP BY 1),
  t AS (SELECT DISTINCT {USER} AS u, transaction_id AS x FROM web_events WHERE {PURCHASE} AND regexp_matches(transaction_id, '\\S')),
  e AS (SELECT DISTINCT a.u AS a, b.u AS b FROM t a JOIN t b ON a.x = b.x),
  r AS (SELECT u AS a, u AS b FROM v UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b)
SELECT v.name AS user_pseudo_id, min(o.name) AS person_id, count(*) AS visitors FROM r JOIN v ON v.u = r.a JOIN v o ON o.u = r.b GROUP BY v.u, v.name"""

INSIGHTS = {
    "sessions_build": SESSIONS_BUILD,
    "ordered_funnel": ORDERED_FUNNEL,
    "double_fired_events": DOUBLE_FIRED_EVENTS,
    "outsized_keys": OUTSIZED_KEYS,
    "unusual_check_days": UNUSUAL_CHECK_DAYS,
    "batch_drift": BATCH_DRIFT,
    "visitor_links": VISITOR_LINKS,
}
