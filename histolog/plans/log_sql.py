"""Reference SQL (DuckDB dialect) of the event-log rules.

Each constant states, as plainly as SQL allows, what one query returns over the
views ``lis_events`` and ``lis_access``.  They are brute-force statements of the
rules (correlated subqueries, full windows), used by the tests to check the
Spark plans; they are not how the library computes anything.
"""

from __future__ import annotations

# The eleven audit columns in table order: the tie-break after time.
TIE_COLUMNS = "eventid, eventdate, eventtime, requisitionid, eventcategory, tokenid, info, machine, status, username, workstation"
TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in TIE_COLUMNS.split(", "))

# Oslo wall time to UTC: the summer offset if that instant shows this wall time
# in Oslo (the earlier instant of an ambiguous time), else the winter offset
# (which also moves a skipped time forward by the gap).
_UTC = (
    "CASE WHEN timezone('Europe/Oslo', timezone('UTC', _l - INTERVAL 2 HOUR)) = _l "
    "THEN _l - INTERVAL 2 HOUR ELSE _l - INTERVAL 1 HOUR END"
)
_LOCAL = "CAST(eventdate AS TIMESTAMP) + to_microseconds(eventtime // 1000)"

EV = f"""ev AS (SELECT * EXCLUDE (_l), {_UTC} AS happened_at
  FROM (SELECT *, {_LOCAL} AS _l FROM lis_events))"""

AC = f"""ac AS (SELECT * EXCLUDE (_l), {_UTC} AS happened_at
  FROM (SELECT requisitionid, eventdate,
               CASE WHEN regexp_full_match(eventtime, '[0-9]+') THEN TRY_CAST(eventtime AS BIGINT) END AS eventtime,
               username,
               CAST(eventdate AS TIMESTAMP)
                 + to_microseconds((CASE WHEN regexp_full_match(eventtime, '[0-9]+') THEN TRY_CAST(eventtime AS BIGINT) END) // 1000) AS _l
        FROM lis_access))"""


def _log(name, etype, at="happened_at", token="requisitionid", ttype=0, user="username", ws="workstation", lab="NULL"):
    return (
        f"CAST({name} AS INT) AS event_name, CAST({etype} AS INT) AS event_type, {at} AS happened_at, "
        f"requisitionid, {token} AS token_id, CAST({ttype} AS INT) AS token_type, CAST(2 AS INT) AS revision, "
        f"{user} AS username, CAST({ws} AS VARCHAR) AS workstation, CAST({lab} AS INT) AS lab_ref"
    )


MINUTES = "TRY_CAST(trunc(TRY_CAST(replace(NULLIF(regexp_extract(status, '(\\d+(,\\d+)?) timer', 1), ''), ',', '.') AS DECIMAL(38,6)) * 60) AS BIGINT)"

ACC_FIN = f"""acc_fin AS (SELECT {_log(20, 2)} FROM ev
  WHERE eventid = 'AO' OR (eventid = 'ERF' AND eventcategory = '2'))"""

SA = f"""sa AS (SELECT requisitionid, happened_at, username FROM (
  SELECT a.requisitionid, a.happened_at, a.username,
         row_number() OVER (PARTITION BY a.requisitionid ORDER BY a.happened_at, a.username ASC NULLS FIRST) AS rn
  FROM ac a
  WHERE a.requisitionid IS NOT NULL AND a.happened_at IS NOT NULL
    AND EXISTS (SELECT 1 FROM ev e WHERE e.eventid = 'AO' AND e.requisitionid = a.requisitionid
                AND e.happened_at > a.happened_at)) WHERE rn = 1)"""

ACC_SA = f"acc_sa AS (SELECT {_log(20, 1, ws='NULL')} FROM sa)"

ACC_SM = f"""tl AS (
  SELECT requisitionid, happened_at, username, 'A' AS kind FROM sa
  UNION ALL
  SELECT requisitionid, happened_at, username, CASE WHEN eventid = 'AO' THEN 'B' ELSE 'C' END
  FROM ev WHERE eventid = 'AO' OR (eventid = 'ERF' AND eventcategory = '2')),
acc_sm AS (SELECT {_log(20, 1, at='prev_at', ws='NULL')} FROM (
  SELECT *, lag(happened_at) OVER (PARTITION BY username ORDER BY happened_at, kind, requisitionid ASC NULLS FIRST) AS prev_at
  FROM tl WHERE username IS NOT NULL AND happened_at IS NOT NULL) WHERE kind = 'C' AND prev_at IS NOT NULL)"""

GF = """gf AS (
  SELECT requisitionid, username, workstation, happened_at FROM ev
  WHERE eventcategory = '934' AND eventid = 'RE' AND info = 'MAKRO'
  UNION ALL
  SELECT r.requisitionid, r.username, r.workstation,
         (SELECT max(g.happened_at) FROM ev g WHERE g.eventcategory = '934'
            AND g.requisitionid = r.requisitionid AND g.username = r.username)
  FROM ev r WHERE r.eventcategory = '934' AND r.eventid = 'RE' AND r.info = 'NYMAKRO'
    AND r.requisitionid IS NOT NULL AND r.username IS NOT NULL)"""

GROSS_FIN = f"gross_fin AS (SELECT {_log(30, 2, lab=0)} FROM gf)"

GROSS_START = f"""gross_start AS (SELECT {_log(30, 1, ws='NULL', lab=0)} FROM (
  SELECT a.requisitionid, a.happened_at, a.username,
         row_number() OVER (PARTITION BY a.requisitionid ORDER BY a.happened_at, a.username) AS rn
  FROM ac a WHERE a.happened_at IS NOT NULL
    AND EXISTS (SELECT 1 FROM gf f WHERE f.requisitionid = a.requisitionid AND f.username = a.username
                AND f.happened_at IS NOT NULL AND f.happened_at > a.happened_at)) WHERE rn = 1)"""

ARCHIVED = f"""archived AS (SELECT {_log(31, 0, ws='NULL')} FROM (
  SELECT requisitionid, username, max(happened_at) AS happened_at FROM ev
  WHERE eventid = 'ARCH' AND regexp_matches(info, '\\S+ \\S+ \\d+ RESTMAT') GROUP BY requisitionid, username))"""

RETRIEVED = f"""retrieved AS (SELECT {_log(32, 0, ws='NULL')} FROM (
  SELECT requisitionid, username, min(happened_at) AS happened_at FROM ev
  WHERE eventid = 'DELA' GROUP BY requisitionid, username))"""

PROC = f"""proc_last AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY requisitionid, tokenid ORDER BY happened_at DESC NULLS LAST, {TIE}) AS rn
  FROM ev WHERE eventcategory = 'FREM' AND eventid = 'START') WHERE rn = 1),
proc AS (
  SELECT {_log(40, 1, token='tokenid', ttype=2, lab=0)} FROM proc_last
  UNION ALL
  SELECT {_log(40, 2, at='happened_at + to_minutes(' + MINUTES + ')', token='tokenid', ttype=2, lab=0)} FROM proc_last)"""

DECAL = f"""decal AS (
  SELECT {_log(41, 2, token='tokenid', ttype=2, lab=0)} FROM ev WHERE eventcategory = 'DEKAL'
  UNION ALL
  SELECT {_log(41, 1, token='tokenid', ttype=2, lab=0)} FROM ev WHERE eventcategory = 'DEKAL' AND eventid = 'START')"""

DECAL_CLEAN = f"""decal AS (
  SELECT {_log(41, "CASE WHEN eventid = 'START' THEN 1 ELSE 2 END", token='tokenid', ttype=2, lab=0)}
  FROM ev WHERE eventcategory = 'DEKAL')"""

MAN_EMB = f"""man_emb AS (SELECT {_log(50, "CASE WHEN eventid = 'START' THEN 1 ELSE 2 END", token='tokenid', ttype=2, lab=0)}
  FROM ev WHERE eventcategory IN ('STØP', 'IN_ATEK2_HBE') AND status = 'STØP')"""

AUTO_EMB = f"""emb AS (SELECT * FROM ev WHERE eventcategory IN ('STØP', 'IN_ATEK2_HBE') AND status IS NOT NULL AND status <> 'STØP'),
auto_emb AS (
  SELECT {_log(51, 1, token='tokenid', ttype=2, lab=0)} FROM (
    SELECT *, row_number() OVER (PARTITION BY requisitionid, tokenid ORDER BY happened_at ASC NULLS LAST, {TIE}) AS rn
    FROM emb WHERE eventid = 'START') WHERE rn = 1
  UNION ALL
  SELECT {_log(51, 2, token='tokenid', ttype=2, lab=0)} FROM (
    SELECT *, row_number() OVER (PARTITION BY requisitionid, tokenid ORDER BY happened_at DESC NULLS LAST, {TIE}) AS rn
    FROM emb WHERE eventid = 'STOP') WHERE rn = 1)"""

COORD = f"""coord AS (SELECT {_log(59, 0, token='tokenid', ttype=2, lab=0)} FROM (
  SELECT *, row_number() OVER (PARTITION BY tokenid ORDER BY happened_at DESC NULLS LAST, {TIE}) AS rn
  FROM ev WHERE eventcategory = 'KOORD' AND eventid = 'STOP') WHERE rn = 1)"""

AUTO_STAIN = f"""auto_stain AS (
  SELECT {_log(70, 1, at='happened_at - INTERVAL 25 MINUTE', token='tokenid', ttype=3, lab=0)} FROM ev
  WHERE eventcategory = 'FARG' AND status = 'IN-TTHIST'
  UNION ALL
  SELECT {_log(70, 2, token='tokenid', ttype=3, lab=0)} FROM ev WHERE eventcategory = 'FARG' AND status = 'IN-TTHIST')"""

MAN_STAIN = f"""man_stain AS (SELECT {_log(71, 2, token='tokenid', ttype=3, lab=0)} FROM ev
  WHERE eventcategory = 'FARG' AND status = 'FARGE')"""

IHC = f"""ihc AS (SELECT {_log(72, "CASE WHEN eventid = 'START' THEN 1 ELSE 2 END", token='tokenid', ttype=3, lab=2)} FROM ev
  WHERE eventcategory = 'FARG' AND status IN ('IN_DAKO_HBE', 'IN_BENCH'))"""

SCAN = f"""scan AS (
  SELECT {_log(85, 1, at='happened_at - INTERVAL 30 MINUTE', token='tokenid', ttype=3, lab=0)} FROM ev WHERE eventcategory = 'SKAN'
  UNION ALL
  SELECT {_log(85, 2, token='tokenid', ttype=3, lab=0)} FROM ev WHERE eventcategory = 'SKAN')"""

DISPATCH = f"""disp AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, info AS recipient,
         row_number() OVER (PARTITION BY requisitionid, info ORDER BY happened_at ASC NULLS LAST, {TIE}) AS rn
  FROM ev WHERE eventid IN ('PAT_DAN', 'PAT_EAN')) WHERE rn = 1),
disp_first AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY requisitionid ORDER BY happened_at ASC NULLS LAST, {TIE}) AS rn
  FROM disp) WHERE rn = 1),
assign AS (SELECT {_log(80, 0, ws='NULL')} FROM disp_first),
reassign AS (SELECT {_log(81, 0, ws='NULL')} FROM disp, (VALUES (1), (2)) copies(n))"""

REASSIGN_CLEAN = f"""reassign AS (SELECT {_log(81, 0, ws='NULL')} FROM disp d
  WHERE NOT EXISTS (SELECT 1 FROM disp_first f WHERE f.requisitionid = d.requisitionid AND f.happened_at = d.happened_at))"""

_LAB = "CASE status WHEN 'SNIMM' THEN 2 WHEN 'SNNYRE' THEN 3 WHEN 'SNNEVRO' THEN 4 WHEN 'SNMOLP' THEN 5 ELSE 0 END"


def _sectioning(clean: bool) -> str:
    closed_next = "next_first" if clean else "next_last"
    return f"""sc AS (SELECT * FROM ev WHERE eventcategory = 'SECT' AND eventid = 'STOP'
  AND username IS NOT NULL AND happened_at IS NOT NULL),
sc_dept AS (SELECT username, status AS dept FROM (
  SELECT username, status, row_number() OVER (PARTITION BY username ORDER BY happened_at, {TIE}) AS rn FROM sc) WHERE rn = 1),
sc_prof0 AS (SELECT username, count(*) AS scans,
  CAST(date_diff('microsecond', min(happened_at), max(happened_at)) AS HUGEINT) AS span_us
  FROM sc GROUP BY username HAVING count(*) >= 2),
sc_prof AS (SELECT p.*, d.dept,
  CAST(span_us AS DOUBLE) / 1e6 / (scans - 1) AS mean_gap_seconds,
  CASE WHEN span_us >= 30000000 * (scans - 1) AND span_us < 900000000 * (scans - 1) THEN 2 ELSE 1 END AS mult,
  CASE WHEN d.dept = 'SNMOLP' THEN 'skip' WHEN span_us < 30000000 * (scans - 1) THEN 'quick'
       WHEN d.dept IN ('SNHIST', 'SNHISTSTOR') THEN 'open' ELSE 'closed' END AS mode
  FROM sc_prof0 p JOIN sc_dept d USING (username)),
sc_gap AS (SELECT s.*, p.mode, p.mult, p.scans AS n_all, p.span_us,
  lag(s.happened_at) OVER (PARTITION BY s.username ORDER BY s.happened_at) AS prev_at
  FROM sc s JOIN sc_prof p USING (username)),
sc_batch AS (SELECT *, CAST(sum(CASE WHEN prev_at IS NOT NULL
      AND CAST(date_diff('microsecond', prev_at, happened_at) AS HUGEINT) * (n_all - 1) > mult * span_us THEN 1 ELSE 0 END)
    OVER (PARTITION BY username ORDER BY happened_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS batch
  FROM sc_gap),
sc_sum AS (SELECT username, batch, any_value(mode) AS mode, min(happened_at) AS lo, max(happened_at) AS hi, count(*) AS n
  FROM sc_batch GROUP BY username, batch),
sc_nb AS (SELECT *, lag(hi) OVER w AS prev_last, lead(lo) OVER w AS next_first, lead(hi) OVER w AS next_last,
  max(batch) OVER (PARTITION BY username) AS last_batch
  FROM sc_sum WHERE mode IN ('open', 'closed') WINDOW w AS (PARTITION BY username ORDER BY batch)),
sc_vals AS (SELECT username, mode, n,
  CASE WHEN mode = 'open' THEN date_diff('microsecond', prev_last, hi) ELSE date_diff('microsecond', lo, next_first) END AS diff_us
  FROM sc_nb),
sc_med AS (SELECT username, mode, CAST(diff_us AS DOUBLE) / (n * 1e6) AS raw_seconds, diff_us, n FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY CAST(diff_us AS DOUBLE) / (n * 1e6), diff_us, n) AS r,
         count(*) OVER (PARTITION BY username) AS k
  FROM sc_vals WHERE diff_us IS NOT NULL) WHERE r = CAST(ceil(k / 2.0) AS BIGINT)),
sc_x AS (SELECT username, mode, raw_seconds,
  CASE WHEN 2 * (diff_us - (diff_us // (n * 1000000)) * n * 1000000) > n * 1000000 THEN diff_us // (n * 1000000) + 1
       WHEN 2 * (diff_us - (diff_us // (n * 1000000)) * n * 1000000) < n * 1000000 THEN diff_us // (n * 1000000)
       ELSE diff_us // (n * 1000000) + (diff_us // (n * 1000000)) % 2 END AS rounded
  FROM sc_med),
sc_bounds AS (SELECT b.username, b.batch, b.mode, b.n AS scans,
  CASE WHEN last_batch = 0 THEN lo
       WHEN b.mode = 'open' AND batch = 0 THEN hi - to_seconds(CAST(least(x.rounded, 1800) * n AS BIGINT))
       WHEN b.mode = 'open' THEN prev_last ELSE lo END AS batch_start,
  CASE WHEN last_batch = 0 THEN hi WHEN b.mode = 'open' THEN hi
       WHEN batch = last_batch THEN lo + to_seconds(CAST(least(x.rounded, 1800) * n AS BIGINT))
       ELSE {closed_next} END AS batch_finish
  FROM sc_nb b LEFT JOIN sc_x x USING (username)),
sect AS (
  SELECT {_log(60, 1, token='tokenid', ttype=2, lab=_LAB)} FROM sc_batch WHERE mode = 'quick'
  UNION ALL
  SELECT {_log(60, 1, at='batch_start', token='tokenid', ttype=2, lab=_LAB)}
  FROM sc_batch s JOIN sc_bounds b USING (username, batch)
  UNION ALL
  SELECT {_log(60, 2, at='batch_finish', token='tokenid', ttype=2, lab=_LAB)}
  FROM sc_batch s JOIN sc_bounds b USING (username, batch))"""


SECTIONING = _sectioning(False)
SECTIONING_CLEAN = _sectioning(True)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _union(*names: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM {n}" for n in names)


_ALL_NAMES = (
    "acc_fin", "acc_sa", "acc_sm", "gross_fin", "gross_start", "archived", "retrieved", "proc", "decal",
    "man_emb", "auto_emb", "coord", "sect", "auto_stain", "man_stain", "ihc", "assign", "reassign", "scan",
)


def _translation(clean: bool) -> str:
    return _with(
        EV, AC, ACC_FIN, SA, ACC_SA, ACC_SM, GF, GROSS_FIN, GROSS_START, ARCHIVED, RETRIEVED, PROC,
        DECAL_CLEAN if clean else DECAL, MAN_EMB, AUTO_EMB, COORD, SECTIONING_CLEAN if clean else SECTIONING,
        AUTO_STAIN, MAN_STAIN, IHC, DISPATCH.replace(
            f"reassign AS (SELECT {_log(81, 0, ws='NULL')} FROM disp, (VALUES (1), (2)) copies(n))", REASSIGN_CLEAN
        ) if clean else DISPATCH, SCAN,
    ) + _union(*_ALL_NAMES)


EVENT_TIMESTAMPS_SQL = _with(
    f"t AS (SELECT requisitionid, eventid, {_LOCAL} AS _l FROM lis_events)"
) + f"SELECT requisitionid, eventid, _l AS local_at, {_UTC} AS happened_at FROM t"

ACCESSIONING_FINISH_SQL = _with(EV, ACC_FIN) + _union("acc_fin")
ACCESSIONING_START_ACCESS_SQL = _with(EV, AC, SA, ACC_SA) + _union("acc_sa")
ACCESSIONING_START_MANUAL_SQL = _with(EV, AC, SA, ACC_SM) + _union("acc_sm")
ACCESSIONING_LOG_SQL = _with(EV, AC, ACC_FIN, SA, ACC_SA, ACC_SM) + _union("acc_fin", "acc_sa", "acc_sm")
GROSSING_FINISH_SQL = _with(EV, GF, GROSS_FIN) + _union("gross_fin")
GROSSING_START_SQL = _with(EV, AC, GF, GROSS_START) + _union("gross_start")
CONTAINER_ARCHIVED_SQL = _with(EV, ARCHIVED) + _union("archived")
CONTAINER_RETRIEVED_SQL = _with(EV, RETRIEVED) + _union("retrieved")
PROCESSING_SQL = _with(EV, PROC) + _union("proc")
PROCESSING_DURATIONS_SQL = (
    f"SELECT status, {MINUTES} AS minutes FROM (SELECT DISTINCT status FROM lis_events "
    "WHERE eventcategory = 'FREM' AND eventid = 'START' AND status IS NOT NULL)"
)
UNREADABLE_DURATIONS_SQL = (
    "SELECT status, count(*) AS rows_found FROM lis_events WHERE eventcategory = 'FREM' AND eventid = 'START' "
    f"GROUP BY status HAVING {MINUTES} IS NULL"
)
DECALCINATION_SQL = _with(EV, DECAL) + _union("decal")
MANUAL_EMBEDDING_SQL = _with(EV, MAN_EMB) + _union("man_emb")
AUTOMATIC_EMBEDDING_SQL = _with(EV, AUTO_EMB) + _union("auto_emb")
EMBEDDING_COORDINATION_SQL = _with(EV, COORD) + _union("coord")
AUTOMATIC_STAINING_SQL = _with(EV, AUTO_STAIN) + _union("auto_stain")
MANUAL_STAINING_SQL = _with(EV, MAN_STAIN) + _union("man_stain")
IHC_STAINING_SQL = _with(EV, IHC) + _union("ihc")
SCANNING_SQL = _with(EV, SCAN) + _union("scan")
CASE_ASSIGNMENT_SQL = _with(EV, DISPATCH) + _union("assign")
CASE_REASSIGNMENT_SQL = _with(EV, DISPATCH) + _union("reassign")
CASE_DISPATCH_RECIPIENTS_SQL = _with(EV, DISPATCH) + f"""SELECT requisitionid, recipient, happened_at AS first_at,
  username AS dispatcher,
  CAST(row_number() OVER (PARTITION BY requisitionid ORDER BY happened_at ASC NULLS LAST, {TIE}) AS INT) AS recipient_rank
FROM disp"""
SECTIONING_PROFILE_SQL = _with(EV, SECTIONING) + """SELECT username, scans, mean_gap_seconds, dept,
  mult * mean_gap_seconds AS threshold_seconds, mode FROM sc_prof"""
SECTIONING_BATCHES_SQL = _with(EV, SECTIONING) + "SELECT username, happened_at, requisitionid, tokenid, batch FROM sc_batch"
SECTIONING_BATCH_SUMMARY_SQL = _with(EV, SECTIONING) + """SELECT username, batch, lo AS first_at, hi AS last_at, n AS scans,
  date_diff('microsecond', lo, hi) / 1e6 AS span_seconds, date_diff('microsecond', lo, hi) / 1e6 / n AS seconds_per_scan
FROM sc_sum"""
SECTIONING_MEDIAN_SQL = _with(EV, SECTIONING) + """SELECT username, mode, raw_seconds,
  CAST(least(rounded, 1800) AS BIGINT) AS seconds, rounded > 1800 AS capped FROM sc_x"""
SECTIONING_BATCH_BOUNDS_SQL = _with(EV, SECTIONING) + "SELECT username, batch, mode, batch_start, batch_finish, scans FROM sc_bounds"
SECTIONING_QUICK_SQL = _with(EV, SECTIONING) + f"SELECT {_log(60, 1, token='tokenid', ttype=2, lab=_LAB)} FROM sc_batch WHERE mode = 'quick'"
SECTIONING_OPEN_START_SQL = _with(EV, SECTIONING) + f"""SELECT {_log(60, 't.event_type', at='CASE WHEN t.event_type = 1 THEN batch_start ELSE batch_finish END', token='tokenid', ttype=2, lab=_LAB)}
FROM sc_batch s JOIN sc_bounds b USING (username, batch), (VALUES (1), (2)) t(event_type) WHERE b.mode = 'open'"""
SECTIONING_OPEN_END_SQL = SECTIONING_OPEN_START_SQL.replace("WHERE b.mode = 'open'", "WHERE b.mode = 'closed'")
TRANSLATE_EVENT_LOG_SQL = _translation(False)
TRANSLATE_EVENT_LOG_CLEAN_SQL = _translation(True)
TRANSLATE_EVENT_LOG_CASE_TOKENS_SQL = (
    "SELECT event_name, event_type, happened_at, requisitionid, requisitionid AS token_id, token_type, revision, "
    f"username, workstation, lab_ref FROM ({TRANSLATE_EVENT_LOG_SQL})"
)


# --- views of the raw tables ---------------------------------------------------------

_ALL11 = TIE_COLUMNS

ACTOR_DAILY_WORKLOAD_SQL = """SELECT username, eventdate, count(*) AS actions, count(DISTINCT requisitionid) AS cases
FROM lis_events WHERE username IS NOT NULL GROUP BY username, eventdate"""

WORKSTATION_HOURLY_LOAD_SQL = """SELECT workstation, CAST(eventtime // 3600000000000 AS INT) AS local_hour,
  count(*) AS actions, count(DISTINCT username) AS users
FROM lis_events WHERE workstation IS NOT NULL AND eventtime IS NOT NULL GROUP BY 1, 2"""

DEDUPE_LIS_EVENTS_SQL = f"SELECT {_ALL11}, count(*) AS copies FROM lis_events GROUP BY ALL"
DUPLICATE_EVENT_ROWS_SQL = f"SELECT {_ALL11}, count(*) AS copies FROM lis_events GROUP BY ALL HAVING count(*) >= 2"

UNMATCHED_EVENT_ROWS_SQL = f"""SELECT {_ALL11} FROM lis_events WHERE NOT COALESCE(
  COALESCE(eventid = 'AO', false) OR COALESCE(eventid = 'ERF' AND eventcategory = '2', false)
  OR COALESCE(eventcategory = '934', false) OR COALESCE(eventid IN ('ARCH', 'DELA'), false)
  OR COALESCE(eventcategory = 'FREM' AND eventid = 'START', false) OR COALESCE(eventcategory = 'DEKAL', false)
  OR COALESCE(eventcategory IN ('STØP', 'IN_ATEK2_HBE') AND status IS NOT NULL, false)
  OR COALESCE(eventcategory = 'KOORD' AND eventid = 'STOP', false) OR COALESCE(eventcategory = 'SECT' AND eventid = 'STOP', false)
  OR COALESCE(eventcategory = 'FARG' AND status IN ('IN-TTHIST', 'FARGE', 'IN_DAKO_HBE', 'IN_BENCH'), false)
  OR COALESCE(eventcategory = 'SKAN', false) OR COALESCE(eventid IN ('PAT_DAN', 'PAT_EAN'), false), false)"""

ORPHAN_ACCESSES_SQL = """SELECT requisitionid, eventdate, eventtime, username FROM lis_access a
WHERE requisitionid IS NULL OR NOT EXISTS (SELECT 1 FROM lis_events e WHERE e.requisitionid = a.requisitionid)"""

ACTOR_PREVIOUS_ACTION_SQL = _with(EV) + f"""SELECT username, happened_at, requisitionid, eventid,
  lag(happened_at) OVER w AS prev_at, lag(eventid) OVER w AS prev_eventid
FROM ev WHERE username IS NOT NULL AND happened_at IS NOT NULL
WINDOW w AS (PARTITION BY username ORDER BY happened_at, {TIE})"""

ACTOR_GAP_TO_NEXT_SQL = _with(EV) + f"""SELECT username, happened_at, requisitionid, eventid,
  date_diff('microsecond', happened_at, lead(happened_at) OVER w) AS gap_us
FROM ev WHERE username IS NOT NULL AND happened_at IS NOT NULL
WINDOW w AS (PARTITION BY username ORDER BY happened_at, {TIE})"""

VALIDATE_LIS_EVENTS_SQL = f"""SELECT * FROM (SELECT {_ALL11},
  CASE WHEN requisitionid IS NULL THEN 'null_case'
       WHEN eventdate IS NULL OR eventtime IS NULL THEN 'null_time'
       WHEN eventtime < 0 OR eventtime >= 86400000000000 THEN 'bad_time'
       WHEN regexp_matches(eventid, '^\\s|\\s$') OR regexp_matches(eventcategory, '^\\s|\\s$') THEN 'padded_code' END AS reason
  FROM lis_events) WHERE reason IS NOT NULL"""

ARCHIVE_RETRIEVAL_LAG_SQL = _with(EV) + """, arch AS (SELECT requisitionid, max(happened_at) AS archived_at FROM ev
  WHERE requisitionid IS NOT NULL AND eventid = 'ARCH' AND regexp_matches(info, '\\S+ \\S+ \\d+ RESTMAT') GROUP BY 1)
SELECT a.requisitionid, a.archived_at, min(e.happened_at) AS retrieved_at,
  date_diff('microsecond', a.archived_at, min(e.happened_at)) / 86400e6 AS days
FROM arch a JOIN ev e ON e.requisitionid = a.requisitionid AND e.eventid = 'DELA' AND e.happened_at > a.archived_at
GROUP BY a.requisitionid, a.archived_at"""

_LATE = f"""late AS (SELECT * EXCLUDE (_l), {_UTC} AS happened_at FROM (SELECT *, {_LOCAL} AS _l FROM lis_events_late))"""

LATE_ARRIVAL_REPORT_SQL = _with(_LATE) + f"""SELECT CAST(delivered_at AS DATE) AS delivery_date, count(*) AS delivered,
  count(*) FILTER (WHERE resent) AS resent, count(*) - count(*) FILTER (WHERE resent) AS fresh,
  max(date_diff('microsecond', happened_at, delivered_at) / 3600e6) AS max_delay_hours
FROM (SELECT l.*, EXISTS (SELECT 1 FROM lis_events e WHERE {' AND '.join(f'e.{c} IS NOT DISTINCT FROM l.{c}' for c in _ALL11.split(', '))}) AS resent
      FROM late l) GROUP BY 1"""

MERGE_LATE_EVENTS_SQL = f"""SELECT {_ALL11} FROM lis_events
UNION ALL
SELECT * FROM (SELECT DISTINCT {_ALL11} FROM lis_events_late EXCEPT SELECT {_ALL11} FROM lis_events)"""

# --- views of the event log ---------------------------------------------------------------

_LOG = f"log AS ({TRANSLATE_EVENT_LOG_SQL})"

ACTIVITY_EVENT_COUNTS_SQL = "WITH " + _LOG + """
SELECT event_name, event_type, count(*) AS events, count(*) FILTER (WHERE happened_at IS NULL) AS null_times,
  count(DISTINCT requisitionid) AS cases FROM log GROUP BY 1, 2"""

CASE_THROUGHPUT_TIMES_SQL = "WITH " + _LOG + """
SELECT requisitionid, min(happened_at) AS first_at, max(happened_at) AS last_at,
  date_diff('microsecond', min(happened_at), max(happened_at)) / 3600e6 AS hours, count(*) AS events
FROM log WHERE requisitionid IS NOT NULL GROUP BY 1"""

ACTIVITY_DURATIONS_SQL = "WITH " + _LOG + """
SELECT * , date_diff('microsecond', started_at, finished_at) / 1e6 AS seconds FROM (
  SELECT event_name, requisitionid, token_id,
    min(happened_at) FILTER (WHERE event_type = 1) AS started_at, max(happened_at) FILTER (WHERE event_type = 2) AS finished_at
  FROM log WHERE happened_at IS NOT NULL AND event_name IS NOT NULL AND requisitionid IS NOT NULL AND token_id IS NOT NULL
  GROUP BY 1, 2, 3) WHERE started_at IS NOT NULL AND finished_at IS NOT NULL"""

_CASE_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ["happened_at", "event_name", "event_type", "token_id", "token_type", "username", "workstation", "lab_ref"]
)

DIRECTLY_FOLLOWS_COUNTS_SQL = "WITH " + _LOG + f"""
SELECT from_name, from_type, event_name AS to_name, event_type AS to_type, count(*) AS pairs FROM (
  SELECT *, lag(event_name) OVER w AS from_name, lag(event_type) OVER w AS from_type FROM log
  WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL
  WINDOW w AS (PARTITION BY requisitionid ORDER BY {_CASE_ORDER})) WHERE from_type IS NOT NULL GROUP BY 1, 2, 3, 4"""

HANDOVER_COUNTS_SQL = "WITH " + _LOG + f"""
SELECT from_user, username AS to_user, count(*) AS handovers FROM (
  SELECT *, lag(username) OVER w AS from_user FROM log
  WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL
  WINDOW w AS (PARTITION BY requisitionid ORDER BY {_CASE_ORDER}))
WHERE from_user IS NOT NULL AND username IS NOT NULL AND from_user <> username GROUP BY 1, 2"""

TRACE_VARIANTS_SQL = "WITH " + _LOG + f"""
, steps AS (SELECT requisitionid, string_agg(CAST(event_name AS VARCHAR) || ':' || CAST(event_type AS VARCHAR), ',' ORDER BY {_CASE_ORDER}) AS v
  FROM log WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL GROUP BY 1)
SELECT coalesce(s.v, '') AS variant, count(*) AS cases
FROM (SELECT DISTINCT requisitionid FROM log WHERE requisitionid IS NOT NULL) c LEFT JOIN steps s USING (requisitionid)
GROUP BY 1"""

LAB_MONTHLY_VOLUME_SQL = "WITH " + _LOG + """
SELECT lab_ref, CAST(date_trunc('month', happened_at) AS DATE) AS month_start, count(*) AS events,
  count(DISTINCT requisitionid) AS cases FROM log WHERE happened_at IS NOT NULL GROUP BY 1, 2"""

OPEN_CASE_BACKLOG_SQL = "WITH " + _LOG + """
, c AS (SELECT requisitionid, CAST(min(happened_at) FILTER (WHERE event_name = 20 AND event_type = 2) AS DATE) AS reg,
    CAST(min(happened_at) FILTER (WHERE event_name = 80) AS DATE) AS disp
  FROM log WHERE requisitionid IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(reg), max(reg), INTERVAL 1 DAY)) AS DATE) AS backlog_date FROM c)
SELECT backlog_date, (SELECT count(*) FROM c WHERE reg <= backlog_date AND (disp IS NULL OR disp > backlog_date)) AS open_cases
FROM d"""

DISPATCH_REASSIGNMENT_RATE_SQL = _with(EV, DISPATCH) + """
SELECT CAST(date_trunc('month', f.happened_at) AS DATE) AS month_start, count(*) AS cases,
  count(*) FILTER (WHERE r.n >= 2) AS reassigned, count(*) FILTER (WHERE r.n >= 2) / count(*) AS rate
FROM disp_first f JOIN (SELECT requisitionid, count(*) AS n FROM disp GROUP BY 1) r USING (requisitionid)
WHERE f.requisitionid IS NOT NULL AND f.happened_at IS NOT NULL GROUP BY 1"""

ACCESSIONING_STAGE_COUNTS_SQL = _with(EV, AC, ACC_FIN, SA, ACC_SA, ACC_SM) + """
SELECT 'finish' AS stage, (SELECT count(*) FROM acc_fin) AS row_count
UNION ALL SELECT 'start_access', (SELECT count(*) FROM acc_sa)
UNION ALL SELECT 'start_manual', (SELECT count(*) FROM acc_sm)
UNION ALL SELECT 'log', (SELECT count(*) FROM acc_fin) + (SELECT count(*) FROM acc_sa) + (SELECT count(*) FROM acc_sm)"""


# --- streaming results (their final state over the whole stream) --------------------------

STREAMING_ROW_ACTIVITIES_SQL = _with(EV, ACC_FIN, DECAL, MAN_EMB, AUTO_STAIN, MAN_STAIN, IHC, SCAN) + _union(
    "acc_fin", "decal", "man_emb", "auto_stain", "man_stain", "ihc", "scan"
)

STREAMING_CASE_PROGRESS_SQL = _with(EV) + """SELECT requisitionid, count(*) AS events, min(happened_at) AS first_at,
  max(happened_at) AS last_at, count(DISTINCT username) AS actors,
  arg_max(eventid, (happened_at IS NOT NULL, happened_at, eventid)) AS last_eventid
FROM ev WHERE requisitionid IS NOT NULL GROUP BY requisitionid"""

STREAMING_HOURLY_COUNTS_SQL = _with(EV) + """SELECT date_trunc('hour', happened_at) AS hour_start, eventcategory, count(*) AS actions
FROM ev WHERE happened_at IS NOT NULL GROUP BY 1, 2"""

STREAMING_ACTOR_SESSIONS_SQL = _with(EV) + """, g AS (
  SELECT username, happened_at,
    CASE WHEN lag(happened_at) OVER (PARTITION BY username ORDER BY happened_at) IS NOT NULL
          AND date_diff('microsecond', lag(happened_at) OVER (PARTITION BY username ORDER BY happened_at), happened_at) > 900000000
         THEN 1 ELSE 0 END AS opens
  FROM ev WHERE username IS NOT NULL AND happened_at IS NOT NULL),
s AS (SELECT *, sum(opens) OVER (PARTITION BY username ORDER BY happened_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT username, min(happened_at) AS session_start, max(happened_at) AS session_end, count(*) AS actions
FROM s GROUP BY username, session"""

STREAMING_DEDUPE_EVENTS_SQL = f"SELECT DISTINCT {_ALL11} FROM (SELECT {_ALL11} FROM lis_events UNION ALL SELECT {_ALL11} FROM lis_events_late)"

STREAMING_EVENT_LOG_SQL = TRANSLATE_EVENT_LOG_SQL
REFRESH_EVENT_LOG_INCREMENTAL_SQL = TRANSLATE_EVENT_LOG_SQL.replace(
    "FROM lis_events))", f"FROM ({MERGE_LATE_EVENTS_SQL})))", 1
)

# The log of the cleaned tables: rows of both deliveries that pass every check, and accesses, each counted once.
NIGHTLY_EVENT_LOG_SQL = TRANSLATE_EVENT_LOG_SQL.replace(
    "FROM lis_events))",
    f"""FROM (SELECT DISTINCT {_ALL11} FROM (SELECT {_ALL11} FROM lis_events UNION ALL SELECT {_ALL11} FROM lis_events_late)
      WHERE requisitionid IS NOT NULL AND eventdate IS NOT NULL AND eventtime BETWEEN 0 AND 86399999999999
        AND NOT coalesce(regexp_matches(eventid, '^\\s|\\s$'), false) AND NOT coalesce(regexp_matches(eventcategory, '^\\s|\\s$'), false))))""",
    1,
).replace("FROM lis_access)", "FROM (SELECT DISTINCT * FROM lis_access))", 1)

# A wall time is skipped when neither offset (+1 h, +2 h) shows it in Oslo, and
# shown twice when both do.
_SHOWN = "timezone('Europe/Oslo', timezone('UTC', _l - INTERVAL {h} HOUR)) = _l"
DST_LOCAL_TIMES_SQL = f"""WITH t AS (
  SELECT 'lis_events' AS table_name, eventdate, {_LOCAL} AS _l FROM lis_events WHERE eventdate IS NOT NULL AND eventtime IS NOT NULL
  UNION ALL
  SELECT 'lis_access', eventdate, CAST(eventdate AS TIMESTAMP) + to_microseconds(TRY_CAST(eventtime AS BIGINT) // 1000)
  FROM lis_access WHERE eventdate IS NOT NULL AND regexp_full_match(eventtime, '[0-9]+') AND TRY_CAST(eventtime AS BIGINT) IS NOT NULL),
k AS (SELECT table_name, eventdate,
  CASE WHEN NOT ({_SHOWN.format(h=1)}) AND NOT ({_SHOWN.format(h=2)}) THEN 'gap'
       WHEN ({_SHOWN.format(h=1)}) AND ({_SHOWN.format(h=2)}) THEN 'overlap' END AS kind FROM t)
SELECT table_name, kind, eventdate, count(*) AS rows_found FROM k WHERE kind IS NOT NULL GROUP BY 1, 2, 3"""

CASE_WAITING_TIMES_SQL = "WITH " + _LOG + """
, spans AS (SELECT requisitionid, event_name, min(happened_at) AS began_at, max(happened_at) AS ended_at
  FROM log WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL GROUP BY 1, 2),
p AS (SELECT requisitionid, event_name AS from_activity, ended_at,
    lead(event_name) OVER w AS to_activity, lead(began_at) OVER w AS next_began_at
  FROM spans WINDOW w AS (PARTITION BY requisitionid ORDER BY began_at, event_name))
SELECT requisitionid, from_activity, to_activity, ended_at, next_began_at,
  date_diff('microsecond', ended_at, next_began_at) / 1e6 AS waited_seconds
FROM p WHERE to_activity IS NOT NULL"""

TECHNICIAN_WEEKLY_THROUGHPUT_SQL = _with(EV, SECTIONING) + """SELECT username, mode,
  CAST(date_trunc('week', happened_at) AS DATE) AS week_start, count(*) AS scans, count(DISTINCT batch) AS batches,
  count(DISTINCT tokenid) AS blocks, min(happened_at) AS first_scan, max(happened_at) AS last_scan
FROM sc_batch GROUP BY 1, 2, 3"""

_LOG_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["happened_at", "event_name", "event_type", "requisitionid", "token_id", "token_type", "revision", "username", "workstation", "lab_ref"]
)
_EXPORT_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["happened_at", "requisitionid", "event_name", "event_type", "token_id", "token_type", "revision", "username", "workstation", "lab_ref"]
)

HEAD_EVENT_LOG_SQL = f"SELECT * FROM ({TRANSLATE_EVENT_LOG_SQL}) ORDER BY {_LOG_ORDER} LIMIT 20"
CASE_TRACE_SQL = (
    f"SELECT * FROM ({TRANSLATE_EVENT_LOG_SQL}) WHERE requisitionid = (SELECT max(requisitionid) FROM lis_events) "
    f"ORDER BY {_LOG_ORDER}"
)
SORT_EVENT_LOG_SQL = f"SELECT * FROM ({TRANSLATE_EVENT_LOG_SQL}) ORDER BY {_EXPORT_ORDER}"

CONVERT_LIS_FILES_SQL = """SELECT requisitionid, eventdate,
  CASE WHEN regexp_full_match(eventtime, '[0-9]+') THEN TRY_CAST(eventtime AS BIGINT) END AS eventtime, username
FROM lis_access"""

WRITE_EVENT_LOG_PARTITIONED_SQL = f"SELECT *, CAST(happened_at AS DATE) AS event_date FROM ({TRANSLATE_EVENT_LOG_SQL})"

# Breadth-first over the directly-follows edges; a path never needs more hops
# than there are steps, which bounds the recursion on cyclic graphs.
ACTIVITY_REACHABILITY_SQL = f"""WITH RECURSIVE e AS (SELECT DISTINCT from_name, from_type, to_name, to_type FROM ({DIRECTLY_FOLLOWS_COUNTS_SQL})),
n AS (SELECT count(*) AS k FROM (SELECT from_name, from_type FROM e UNION SELECT to_name, to_type FROM e)),
r(from_name, from_type, to_name, to_type, hops) AS (
  SELECT from_name, from_type, to_name, to_type, 1 FROM e
  UNION
  SELECT r.from_name, r.from_type, e.to_name, e.to_type, r.hops + 1
  FROM r JOIN e ON r.to_name = e.from_name AND r.to_type = e.from_type
  WHERE r.hops < (SELECT k FROM n))
SELECT from_name, from_type, to_name, to_type, CAST(min(hops) AS INT) AS hops FROM r GROUP BY 1, 2, 3, 4"""

STAIN_TURNAROUND_SQL = _with(EV) + """, starts AS (
  SELECT DISTINCT ON (tokenid) tokenid, status AS stain_line, begun AS started_at FROM (
    SELECT tokenid, status, CASE WHEN status = 'IN-TTHIST' THEN happened_at - INTERVAL 25 MINUTE ELSE happened_at END AS begun
    FROM ev WHERE eventcategory = 'FARG' AND tokenid IS NOT NULL AND happened_at IS NOT NULL
      AND (status = 'IN-TTHIST' OR (status IN ('IN_DAKO_HBE', 'IN_BENCH') AND eventid = 'START')))
  ORDER BY tokenid, begun, status),
slides AS (
  SELECT tokenid AS token_id, stain_line, started_at, min(happened_at) AS scanned_at
  FROM starts JOIN ev USING (tokenid) WHERE eventcategory = 'SKAN' AND happened_at >= started_at GROUP BY ALL),
ranked AS (
  SELECT *, date_diff('microsecond', started_at, scanned_at) / 1000000.0::DOUBLE AS seconds,
    row_number() OVER (PARTITION BY stain_line ORDER BY scanned_at - started_at) AS nth, count(*) OVER (PARTITION BY stain_line) AS n
  FROM slides)
SELECT token_id, stain_line, started_at, scanned_at, seconds,
""" + ",\n".join(
    f"  max(CASE WHEN nth = (n * {p} + 99) // 100 THEN seconds END) OVER (PARTITION BY stain_line) AS line_p{p}" for p in (50, 90, 99)
) + "\nFROM ranked"

# Shares are compared as whole numbers: 100 * kept >= 90 * reached.
PROCESS_ORDER_DEVIATIONS_SQL = f"""WITH reached AS (
  SELECT requisitionid, event_name AS activity, min(happened_at) AS at FROM ({TRANSLATE_EVENT_LOG_CLEAN_SQL})
  WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.activity, p.activity AS prior_activity, count(*) AS kept FROM reached a JOIN reached p
  ON a.requisitionid = p.requisitionid AND p.at < a.at GROUP BY ALL),
rules AS (SELECT activity, prior_activity, kept / n AS normal_share
  FROM pairs JOIN (SELECT activity, count(*) AS n FROM reached GROUP BY ALL) USING (activity) WHERE 100 * kept >= 90 * n)
SELECT a.requisitionid, a.activity, r.prior_activity, a.at AS reached_at, p.at AS prior_at, r.normal_share
FROM reached a JOIN rules r USING (activity)
LEFT JOIN reached p ON p.requisitionid = a.requisitionid AND p.activity = r.prior_activity
WHERE p.at IS NULL OR p.at >= a.at"""

_XML = "regexp_replace(workstation, '[^\\x09\\x0A\\x0D\\x{20}-\\x{D7FF}\\x{E000}-\\x{FFFD}\\x{10000}-\\x{10FFFF}]', chr(65533), 'g')"
EXPORT_XES_SQL = f"""SELECT CAST(requisitionid AS VARCHAR) AS trace,
  CAST(row_number() OVER (PARTITION BY requisitionid ORDER BY happened_at, event_name, event_type, token_id NULLS FIRST,
    token_type NULLS FIRST, username NULLS FIRST, workstation NULLS FIRST, lab_ref NULLS FIRST) AS INT) AS position,
  CAST(event_name AS VARCHAR) AS activity, CASE WHEN event_type = 1 THEN 'start' ELSE 'complete' END AS transition,
  happened_at, CAST(username AS VARCHAR) AS resource, token_id, token_type, {_XML} AS workstation, lab_ref
FROM ({TRANSLATE_EVENT_LOG_SQL}) WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL"""

_COPIES = "event_name, event_type, happened_at, requisitionid, token_id, token_type, revision, username, workstation, lab_ref"
EVENT_LOG_CHANGES_SQL = f"""SELECT {_COPIES}, CAST(sum(b) AS BIGINT) AS copies_before, CAST(sum(a) AS BIGINT) AS copies_after FROM (
  SELECT {_COPIES}, 1 AS b, 0 AS a FROM ({TRANSLATE_EVENT_LOG_SQL})
  UNION ALL SELECT {_COPIES}, 0, 1 FROM ({REFRESH_EVENT_LOG_INCREMENTAL_SQL}))
GROUP BY {_COPIES} HAVING sum(b) <> sum(a)"""

ACTIVITY_QUEUES_SQL = f"""WITH l AS (SELECT DISTINCT event_name, token_type, token_id, happened_at AS t FROM ({TRANSLATE_EVENT_LOG_CLEAN_SQL})
  WHERE token_type IN (2, 3) AND token_id IS NOT NULL AND happened_at IS NOT NULL),
e AS (SELECT event_name, token_type, token_id, min(t) AS entered FROM l GROUP BY ALL),
w AS (SELECT e.event_name, e.token_type, e.token_id, entered, max(t) AS since FROM e JOIN l USING (token_type, token_id) WHERE t < entered GROUP BY ALL),
h AS (SELECT event_name, since, entered, unnest(generate_series(date_trunc('hour', since), entered, INTERVAL 1 HOUR)) AS hour_at FROM w)
SELECT event_name, hour_at, count(*) AS waiting, date_diff('microsecond', min(since), hour_at) / 3600e6 AS longest_wait_hours
FROM h WHERE hour_at >= since AND hour_at < entered GROUP BY event_name, hour_at"""
