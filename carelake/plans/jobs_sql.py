"""What the jobs of ``carelake.plans.jobs`` return, stated as DuckDB SQL.

Each constant is a query over views named like the feed tables (encounters,
encounter_changes, demographics, ...).  They restate the rules independently of
the Spark plans - brute force where that is simpler (self-joins, recursive
closure) - and the test suite compares every job with its statement.  Jobs
with approximate or run-dependent output (sketches, ingestion times, the
learned model) have no statement here; their tests check bounds instead.
"""

from __future__ import annotations

# Rule fragments ---------------------------------------------------------------

EVENT_TIME = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?)?')
      THEN TRY_CAST({c} AS TIMESTAMP) END"""
MESSAGE_TIME = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?')
      THEN TRY_CAST(replace({c}, 'Z', '') AS TIMESTAMP) END"""
TITLE = "array_to_string(list_transform(string_split(trim({c}, ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"
CODE = "upper(trim({c}, ' '))"
AMOUNT = "CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim({c}, ' ') AS DECIMAL(38,10)) END"
MONEY = "CAST(round(coalesce({c}, 0), 2) AS DOUBLE)"


def _f(template: str, c: str) -> str:
    return template.format(c=c)


SURVIVOR_ORDER = (
    "event_time DESC NULLS LAST, patient_id ASC NULLS LAST, facility ASC NULLS LAST, "
    "encounter_type ASC NULLS LAST, provider_id ASC NULLS LAST, status ASC NULLS LAST"
)

CLEAN = f"""
clean_norm AS (
  SELECT encounter_id, patient_id, {_f(EVENT_TIME, 'event_time')} AS event_time,
         {_f(CODE, 'facility')} AS facility, {_f(TITLE, 'encounter_type')} AS encounter_type,
         provider_id, {_f(CODE, 'status')} AS status
  FROM encounters),
clean_valid AS (
  SELECT *, CAST(event_time AS DATE) AS event_date FROM clean_norm
  WHERE event_time IS NOT NULL AND patient_id IS NOT NULL AND patient_id <> ''),
clean AS (
  SELECT encounter_id, patient_id, event_time, facility, encounter_type, provider_id, status, event_date
  FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY {SURVIVOR_ORDER}) AS rn FROM clean_valid)
  WHERE rn = 1)"""

MERGED = f"""{CLEAN},
chg AS (SELECT * FROM encounter_changes WHERE op IN ('I', 'U', 'D')),
chg_key AS (
  SELECT encounter_id, max(CASE WHEN op = 'U' THEN status END) AS new_status,
         bool_or(op = 'D') AS deleted, bool_or(op = 'I') AS inserted
  FROM chg GROUP BY encounter_id),
chg_kept AS (
  SELECT c.encounter_id, c.patient_id, c.event_time, c.facility, c.encounter_type, c.provider_id,
         coalesce(k.new_status, c.status) AS status, c.event_date
  FROM clean c LEFT JOIN chg_key k ON c.encounter_id = k.encounter_id
  WHERE NOT coalesce(k.deleted, false) AND NOT coalesce(k.inserted, false)),
chg_ins AS (
  SELECT encounter_id, patient_id, {_f(EVENT_TIME, 'event_time')} AS event_time, facility, encounter_type,
         provider_id, status
  FROM chg WHERE op = 'I'),
chg_ins_kept AS (
  SELECT encounter_id, patient_id, event_time, facility, encounter_type, provider_id, status,
         CAST(event_time AS DATE) AS event_date
  FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY {SURVIVOR_ORDER}) AS rn FROM chg_ins)
  WHERE rn = 1),
merged AS (SELECT * FROM chg_kept UNION ALL SELECT * FROM chg_ins_kept)"""

PAYLOAD_COLS = ("patient_id", "event_time", "facility", "encounter_type", "provider_id", "status")
_REPLAY_ORDER = "seq, op_rank, " + ", ".join(f"{c} ASC NULLS FIRST" for c in PAYLOAD_COLS)

LATEST = f"""{CLEAN},
lw AS (
  SELECT *, CASE op WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END AS op_rank
  FROM encounter_changes WHERE op IN ('I', 'U', 'D')),
lw_pos AS (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY {_REPLAY_ORDER}) AS pos FROM lw),
lw_anchor_pos AS (SELECT encounter_id, max(pos) FILTER (WHERE op IN ('I', 'D')) AS apos FROM lw_pos GROUP BY encounter_id),
lw_anchor AS (SELECT p.* FROM lw_pos p JOIN lw_anchor_pos a ON p.encounter_id = a.encounter_id AND p.pos = a.apos),
lw_upd AS (
  SELECT p.encounter_id,
         {", ".join(f"arg_max(p.{c}, p.pos) FILTER (WHERE p.{c} IS NOT NULL) AS u_{c}" for c in PAYLOAD_COLS)}
  FROM lw_pos p LEFT JOIN lw_anchor_pos a ON p.encounter_id = a.encounter_id
  WHERE p.op = 'U' AND (a.apos IS NULL OR p.pos > a.apos)
  GROUP BY p.encounter_id),
lw_inserted AS (
  SELECT a.encounter_id,
         coalesce(u.u_patient_id, a.patient_id) AS patient_id,
         {_f(EVENT_TIME, "coalesce(u.u_event_time, a.event_time)")} AS event_time,
         coalesce(u.u_facility, a.facility) AS facility,
         coalesce(u.u_encounter_type, a.encounter_type) AS encounter_type,
         coalesce(u.u_provider_id, a.provider_id) AS provider_id,
         coalesce(u.u_status, a.status) AS status
  FROM lw_anchor a LEFT JOIN lw_upd u ON a.encounter_id = u.encounter_id
  WHERE a.op = 'I'),
lw_carried AS (
  SELECT c.encounter_id,
         coalesce(u.u_patient_id, c.patient_id) AS patient_id,
         CASE WHEN u.u_event_time IS NOT NULL THEN {_f(EVENT_TIME, 'u.u_event_time')} ELSE c.event_time END AS event_time,
         coalesce(u.u_facility, c.facility) AS facility,
         coalesce(u.u_encounter_type, c.encounter_type) AS encounter_type,
         coalesce(u.u_provider_id, c.provider_id) AS provider_id,
         coalesce(u.u_status, c.status) AS status
  FROM clean c
  LEFT JOIN lw_anchor_pos a ON c.encounter_id = a.encounter_id
  LEFT JOIN lw_upd u ON c.encounter_id = u.encounter_id
  WHERE a.apos IS NULL),
latest AS (
  SELECT *, CAST(event_time AS DATE) AS event_date FROM (SELECT * FROM lw_carried UNION ALL SELECT * FROM lw_inserted))"""

ENC_COLS = "encounter_id, patient_id, event_time, facility, encounter_type, provider_id, status, event_date"

VIEW = f"""{MERGED},
v_enc AS (
  SELECT patient_id, count(*) AS total_encounters, max(event_time) AS last_encounter,
         count(DISTINCT facility) AS facilities_visited, count(DISTINCT provider_id) AS providers_seen
  FROM merged GROUP BY patient_id),
v_claims AS (
  SELECT patient_id, count(*) AS total_claims, sum({_f(AMOUNT, 'claim_amount')}) AS amount
  FROM claims GROUP BY patient_id),
v_labs AS (SELECT patient_id, count(*) AS total_labs FROM labs GROUP BY patient_id),
view AS (
  SELECT d.patient_id, d.sex, d.date_of_birth,
         CAST(coalesce(e.total_encounters, 0) AS BIGINT) AS total_encounters, e.last_encounter,
         CAST(coalesce(e.facilities_visited, 0) AS BIGINT) AS facilities_visited,
         CAST(coalesce(e.providers_seen, 0) AS BIGINT) AS providers_seen,
         CAST(coalesce(c.total_claims, 0) AS BIGINT) AS total_claims,
         {_f(MONEY, 'c.amount')} AS total_claim_amount,
         CAST(coalesce(l.total_labs, 0) AS BIGINT) AS total_labs
  FROM demographics d
  LEFT JOIN v_enc e ON d.patient_id = e.patient_id
  LEFT JOIN v_claims c ON d.patient_id = c.patient_id
  LEFT JOIN v_labs l ON d.patient_id = l.patient_id)"""

VIEW_COLS = (
    "patient_id, sex, date_of_birth, total_encounters, last_encounter, facilities_visited, "
    "providers_seen, total_claims, total_claim_amount, total_labs"
)

SCORED = f"""{VIEW},
scored AS (
  SELECT *,
    CAST((CASE WHEN total_encounters >= 10 THEN 30 WHEN total_encounters >= 5 THEN 15 ELSE 0 END)
       + (CASE WHEN facilities_visited >= 8 THEN 20 WHEN facilities_visited >= 4 THEN 10 ELSE 0 END)
       + (CASE WHEN total_claim_amount >= 80000 THEN 25 WHEN total_claim_amount >= 30000 THEN 12 ELSE 0 END)
       + (CASE WHEN total_labs >= 12 THEN 15 ELSE 0 END) AS INTEGER) AS risk_score
  FROM view),
scored_tier AS (
  SELECT *, CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
         CASE WHEN risk_score >= 60 THEN '🚨 ALERT care team' ELSE '' END AS alert
  FROM scored)"""

ALERT_COLS = "patient_id, risk_score, total_encounters, facilities_visited, total_claim_amount, total_labs, alert"

MESSAGES_LAT = f"""lat AS (
  SELECT *, CAST(epoch_us(received_at) - epoch_us(timezone('UTC', {_f(MESSAGE_TIME, 'event_time')})) AS DOUBLE) / 1000000.0 AS latency_seconds
  FROM hl7_messages)"""

ROLLUP = "event_date, facility, encounter_type, count(*) AS encounters, count(DISTINCT patient_id) AS unique_patients"

# Statements ---------------------------------------------------------------------

SILVER_ENCOUNTERS = f"WITH {CLEAN} SELECT * FROM clean"

GOLD_ENCOUNTER_DAILY = f"WITH {CLEAN} SELECT {ROLLUP} FROM clean GROUP BY ALL"

GOLD_ENCOUNTER_DAILY_AFTER_CHANGES = f"WITH {MERGED} SELECT {ROLLUP} FROM merged GROUP BY ALL"

DAILY_ROLLUP_SORTED = f"""WITH {CLEAN}, r AS (SELECT {ROLLUP} FROM clean GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY event_date ASC NULLS FIRST, facility ASC NULLS FIRST, encounter_type ASC NULLS FIRST) AS BIGINT) AS position,
       event_date, facility, encounter_type, encounters, unique_patients
FROM r"""

FACILITY_ROLLING_7DAY = f"""WITH {CLEAN}, d AS (
  SELECT facility, event_date, count(*) AS encounters FROM clean WHERE facility IS NOT NULL GROUP BY ALL)
SELECT a.facility, a.event_date, a.encounters, CAST(sum(b.encounters) AS BIGINT) AS rolling_7day
FROM d a JOIN d b ON a.facility = b.facility AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY a.facility, a.event_date, a.encounters"""

RETURN_VISITS_30D = f"""WITH {CLEAN}, f AS (
  SELECT c.facility, EXISTS (
    SELECT 1 FROM clean n WHERE n.patient_id = c.patient_id AND n.event_time > c.event_time
      AND n.event_time <= c.event_time + INTERVAL 720 HOUR) AS r
  FROM clean c WHERE c.facility IS NOT NULL)
SELECT facility, count(*) AS encounters, count(*) FILTER (WHERE r) AS returns,
       count(*) FILTER (WHERE r) / count(*) AS return_rate
FROM f GROUP BY facility"""

ENCOUNTER_PROVIDER_ENRICHED = f"""WITH {CLEAN}
SELECT c.*, p.provider_name, p.specialty FROM clean c LEFT JOIN providers p ON c.provider_id = p.provider_id"""

PROVIDER_SPECIALTY_VOLUME = f"""WITH {CLEAN}
SELECT c.facility, {_f(CODE, 'p.specialty')} AS specialty, count(*) AS encounters,
       count(DISTINCT c.patient_id) AS patients, count(DISTINCT c.provider_id) AS providers
FROM clean c LEFT JOIN providers p ON c.provider_id = p.provider_id GROUP BY ALL"""

PROVIDER_WORKLOAD = f"""WITH {CLEAN}, w AS (
  SELECT provider_id, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
         count(DISTINCT facility) AS facilities, min(event_time) AS first_encounter, max(event_time) AS last_encounter
  FROM clean GROUP BY provider_id)
SELECT p.provider_id, p.provider_name, p.specialty, coalesce(w.encounters, 0) AS encounters,
       coalesce(w.patients, 0) AS patients, coalesce(w.facilities, 0) AS facilities, w.first_encounter, w.last_encounter
FROM providers p LEFT JOIN w ON p.provider_id = w.provider_id"""

ENCOUNTERS_MISSING_PROVIDER = f"WITH {CLEAN} SELECT * FROM clean WHERE provider_id IS NULL"

LAST_ENCOUNTER_PER_PATIENT = f"""WITH {CLEAN}, r AS (
  SELECT *, count(*) OVER (PARTITION BY patient_id) AS encounters,
         row_number() OVER (PARTITION BY patient_id ORDER BY event_time DESC, encounter_id DESC) AS rn
  FROM clean)
SELECT patient_id, encounters, event_time AS last_encounter, encounter_id AS last_encounter_id,
       facility AS last_facility, encounter_type AS last_type
FROM r WHERE rn = 1"""

PATIENT_360 = f"WITH {VIEW} SELECT {VIEW_COLS} FROM view"

PATIENT_RISK_SCORES = f"WITH {SCORED} SELECT {VIEW_COLS}, risk_score, risk_tier, alert FROM scored_tier"

RISK_TIER_COUNTS = f"""WITH {SCORED}, t(risk_tier) AS (VALUES ('HIGH'), ('MEDIUM'), ('LOW'))
SELECT t.risk_tier, count(s.patient_id) AS patients, avg(s.risk_score) AS avg_score
FROM t LEFT JOIN scored_tier s ON s.risk_tier = t.risk_tier GROUP BY t.risk_tier"""

HIGH_RISK_ALERTS = f"WITH {SCORED} SELECT {ALERT_COLS} FROM scored_tier WHERE risk_tier = 'HIGH'"

TOP_PATIENTS_BY_ENCOUNTERS = f"""WITH {VIEW}
SELECT CAST(row_number() OVER (ORDER BY total_encounters DESC, patient_id ASC) AS INTEGER) AS rank,
       patient_id, total_encounters, last_encounter, facilities_visited
FROM view ORDER BY total_encounters DESC, patient_id ASC LIMIT 5"""

MASK_PATIENT_360 = f"""WITH {VIEW}
SELECT patient_id, sex, CASE WHEN date_of_birth IS NOT NULL THEN substring(date_of_birth, 1, 4) || '-**-**' END AS date_of_birth,
       total_encounters, last_encounter, facilities_visited, providers_seen, total_claims, total_claim_amount, total_labs
FROM view"""

MASK_DEMOGRAPHICS = """SELECT patient_id, '*** MASKED ***' AS name,
       CASE WHEN date_of_birth IS NOT NULL THEN substring(date_of_birth, 1, 4) || '-**-**' END AS date_of_birth,
       CASE WHEN ssn IS NOT NULL THEN '***-**-' || right(ssn, 4) END AS ssn, sex
FROM demographics"""

CLAIM_TOTALS_PER_PATIENT = f"""SELECT patient_id, count(*) AS claims,
  count(*) FILTER (WHERE {_f(AMOUNT, 'claim_amount')} IS NULL) AS bad_amounts,
  {_f(MONEY, f"sum({_f(AMOUNT, 'claim_amount')})")} AS total_amount,
  {_f(MONEY, f"sum({_f(AMOUNT, 'claim_amount')}) FILTER (WHERE {_f(CODE, 'claim_status')} = 'PAID')")} AS paid_amount,
  {_f(MONEY, f"sum({_f(AMOUNT, 'claim_amount')}) FILTER (WHERE {_f(CODE, 'claim_status')} = 'DENIED')")} AS denied_amount,
  {_f(MONEY, f"sum({_f(AMOUNT, 'claim_amount')}) FILTER (WHERE {_f(CODE, 'claim_status')} = 'PENDING')")} AS pending_amount
FROM claims WHERE patient_id IS NOT NULL GROUP BY patient_id"""

BILLING_CLAIMS_RECONCILIATION = f"""WITH b AS (
  SELECT patient_id, count(*) AS bills, sum({_f(AMOUNT, 'billed_amount')}) AS billed FROM billing GROUP BY patient_id),
c AS (
  SELECT patient_id, count(*) AS claims, sum({_f(AMOUNT, 'claim_amount')}) AS claimed,
         sum({_f(AMOUNT, 'claim_amount')}) FILTER (WHERE {_f(CODE, 'claim_status')} = 'PAID') AS paid
  FROM claims GROUP BY patient_id)
SELECT d.patient_id, CAST(coalesce(b.bills, 0) AS BIGINT) AS bills, CAST(coalesce(c.claims, 0) AS BIGINT) AS claims,
       {_f(MONEY, 'b.billed')} AS billed_total, {_f(MONEY, 'c.claimed')} AS claimed_total, {_f(MONEY, 'c.paid')} AS paid_total,
       {_f(MONEY, 'coalesce(b.billed, 0) - coalesce(c.claimed, 0)')} AS difference
FROM demographics d LEFT JOIN b ON d.patient_id = b.patient_id LEFT JOIN c ON d.patient_id = c.patient_id"""

LAB_RESULT_STATS = f"""SELECT {_f(CODE, 'test_name')} AS test, count(*) AS tests, count(DISTINCT patient_id) AS patients,
  count({_f(AMOUNT, 'result_value')}) AS numeric_results,
  CAST(min({_f(AMOUNT, 'result_value')}) AS DOUBLE) AS min_result,
  CAST(sum({_f(AMOUNT, 'result_value')}) AS DOUBLE) / count({_f(AMOUNT, 'result_value')}) AS avg_result,
  CAST(max({_f(AMOUNT, 'result_value')}) AS DOUBLE) AS max_result
FROM labs GROUP BY 1"""

SILVER_CLAIMS_TYPED = f"""SELECT claim_id, patient_id, CAST(round({_f(AMOUNT, 'claim_amount')}, 2) AS DOUBLE) AS claim_amount,
  {_f(AMOUNT, 'claim_amount')} IS NOT NULL AS amount_valid, {_f(CODE, 'claim_status')} AS claim_status
FROM (SELECT DISTINCT claim_id, patient_id, claim_amount, claim_status FROM claims)"""

SILVER_LABS_TYPED = f"""SELECT lab_id, patient_id,
  CASE lower(trim(test_name, ' ')) WHEN 'cbc' THEN 'CBC' WHEN 'lipid panel' THEN 'Lipid Panel' WHEN 'hba1c' THEN 'HbA1c'
       WHEN 'metabolic panel' THEN 'Metabolic Panel' WHEN 'troponin' THEN 'Troponin' ELSE trim(test_name, ' ') END AS test_name,
  CAST({_f(AMOUNT, 'result_value')} AS DOUBLE) AS result_value, result_value AS result_text
FROM (SELECT DISTINCT lab_id, patient_id, test_name, result_value FROM labs)"""

CLAIMS_QUARANTINE = f"""WITH q AS (
  SELECT c.claim_id, c.patient_id, c.claim_amount, c.claim_status,
    CASE WHEN c.patient_id IS NULL OR trim(c.patient_id, ' ') = '' THEN 'missing_patient'
         WHEN NOT EXISTS (SELECT 1 FROM demographics d WHERE d.patient_id = c.patient_id) THEN 'unknown_patient'
         WHEN {_f(AMOUNT, 'c.claim_amount')} IS NULL THEN 'bad_amount'
         WHEN {_f(CODE, 'c.claim_status')} IS NULL OR {_f(CODE, 'c.claim_status')} NOT IN ('PAID', 'DENIED', 'PENDING') THEN 'bad_status'
    END AS reason
  FROM claims c)
SELECT * FROM q WHERE reason IS NOT NULL"""

DQ_GATE_ENCOUNTERS = f"""WITH g AS (
  SELECT e.*, {_f(EVENT_TIME, 'e.event_time')} AS t, {_f(CODE, 'e.facility')} AS nf, {_f(TITLE, 'e.encounter_type')} AS nt,
         {_f(CODE, 'e.status')} AS ns
  FROM encounters e),
r AS (
  SELECT *, t IS NOT NULL AND patient_id IS NOT NULL AND patient_id <> '' AS ok,
    row_number() OVER (PARTITION BY encounter_id ORDER BY (t IS NOT NULL AND patient_id IS NOT NULL AND patient_id <> '') DESC,
      t DESC NULLS LAST, patient_id ASC NULLS LAST, nf ASC NULLS LAST, nt ASC NULLS LAST, provider_id ASC NULLS LAST, ns ASC NULLS LAST,
      event_time ASC NULLS LAST, facility ASC NULLS LAST, encounter_type ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM g)
SELECT encounter_id, patient_id, event_time, facility, encounter_type, provider_id, status,
  CASE WHEN t IS NULL THEN 'bad_time' WHEN patient_id IS NULL OR patient_id = '' THEN 'missing_patient'
       WHEN rn > 1 THEN 'duplicate' END AS reason
FROM r"""

CDC_APPLY = f"WITH {MERGED} SELECT * FROM merged"
CDC_LATEST_WINS = f"WITH {LATEST} SELECT {ENC_COLS} FROM latest"
CDC_INCREMENTAL_PARTITIONS = CDC_APPLY
CDC_REPLAY_IDEMPOTENT = CDC_LATEST_WINS
AMENDED_OR_CANCELLED_ENCOUNTERS = f"WITH {MERGED} SELECT * FROM merged WHERE status IN ('AMENDED', 'CANCELLED')"
LINEAGE_TAG = f"WITH {MERGED} SELECT *, 'silver/encounters' AS _lineage_source FROM merged"

CDC_MERGE_STATS = f"""WITH {MERGED}
SELECT (SELECT count(*) FROM clean) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (WHERE status IN ('AMENDED', 'CANCELLED')) AS status_changed
FROM merged"""

CHANGE_FEED_OP_COUNTS = """SELECT op, count(*) AS changes, count(DISTINCT encounter_id) AS keys,
  coalesce(op IN ('I', 'U', 'D'), false) AS valid
FROM encounter_changes GROUP BY op"""

CHANGE_FEED_HAS_INSERTS = """SELECT coalesce(bool_or(op = 'I'), false) AS has_inserts, coalesce(bool_or(op = 'U'), false) AS has_updates,
  coalesce(bool_or(op = 'D'), false) AS has_deletes, true AS insert_columns
FROM encounter_changes"""

CHANGES_IGNORED_REPORT = f"""WITH {CLEAN}, known AS (
  SELECT encounter_id FROM clean UNION SELECT encounter_id FROM encounter_changes WHERE op = 'I'),
r AS (
  SELECT op, encounter_id, status, seq,
    CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'invalid_op'
         WHEN op IN ('U', 'D') AND encounter_id NOT IN (SELECT encounter_id FROM known) THEN 'unknown_key'
         WHEN op = 'U' AND status IS NULL THEN 'null_status' END AS reason
  FROM encounter_changes)
SELECT * FROM r WHERE reason IS NOT NULL"""

DQ_FRESHNESS = f"""WITH {MERGED}
SELECT max(event_date) AS latest_event_date, CAST(DATE '2024-06-01' - max(event_date) AS INTEGER) AS age_days, 'OK' AS status
FROM merged"""

DQ_SCHEMA_DRIFT = "SELECT CAST([] AS VARCHAR[]) AS missing, CAST([] AS VARCHAR[]) AS unexpected, 'OK' AS status"

_NULL_RATE_ROW = """SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(floor((count(*) FILTER (WHERE {c} IS NULL) * 20000 + count(*)) / (2 * count(*))) / 10000.0 AS DOUBLE) END AS null_rate,
  CASE WHEN count(*) = 0 OR count(*) FILTER (WHERE {c} IS NULL) * 50 < count(*) THEN 'OK' ELSE 'ALERT' END AS status
FROM merged"""


DQ_ROW_COUNT = f"WITH {MERGED} SELECT count(*) AS rows, CASE WHEN count(*) > 0 THEN 'OK' ELSE 'ALERT' END AS status FROM merged"

_NULL_RATE_ROWS = " UNION ALL ".join(_NULL_RATE_ROW.format(c=c) for c in ("patient_id", "event_time", "provider_id"))

DQ_NULL_RATE = f"WITH {MERGED} {_NULL_RATE_ROWS}"

DQ_SLO_REPORT = f"""WITH {MERGED}, nr AS ({_NULL_RATE_ROWS}),
checks AS (
  SELECT 1 AS i, 'freshness' AS check_name, 'OK' AS status, strftime(max(event_date), '%Y-%m-%d') AS value FROM merged
  UNION ALL SELECT 2, 'schema_drift', 'OK', 'missing=;unexpected='
  UNION ALL SELECT 3, 'null_anomaly[' || column_name || ']', status, printf('%.4f', null_rate) FROM nr
  UNION ALL SELECT 4, 'row_count', CASE WHEN count(*) > 0 THEN 'OK' ELSE 'ALERT' END, CAST(count(*) AS VARCHAR) FROM merged)
SELECT check_name, status, value FROM checks
UNION ALL
SELECT 'SLA/SLO', CASE WHEN bool_and(status = 'OK') THEN 'MET' ELSE 'BREACHED' END, NULL FROM checks"""

AVAILABILITY_SLO = """WITH u AS (SELECT DISTINCT * FROM uptime_log),
a AS (SELECT service, coalesce(sum(uptime_minutes), 0.0) AS uptime_total, CAST(sum(window_minutes) AS BIGINT) AS window_total
      FROM u GROUP BY service)
SELECT service, uptime_total, window_total,
  CASE WHEN window_total = 0 THEN 0.0 ELSE round(uptime_total / window_total, 6) END AS availability, CAST(0.9999 AS DOUBLE) AS slo,
  CASE WHEN window_total > 0 AND uptime_total / window_total >= 0.9999 THEN 'MET' ELSE 'BREACHED' END AS status
FROM a"""

AVAILABILITY_DAILY = """WITH u AS (SELECT DISTINCT * FROM uptime_log),
a AS (SELECT service, CAST(timezone('UTC', window_start) AS DATE) AS report_date,
             coalesce(sum(uptime_minutes), 0.0) AS uptime_total, CAST(sum(window_minutes) AS BIGINT) AS window_total
      FROM u GROUP BY ALL)
SELECT service, report_date, uptime_total, window_total,
  CASE WHEN window_total = 0 THEN 0.0 ELSE round(uptime_total / window_total, 6) END AS availability,
  CASE WHEN window_total > 0 AND uptime_total / window_total >= 0.9999 THEN 'MET' ELSE 'BREACHED' END AS status
FROM a"""

INGEST_LATENCY_P95 = f"""WITH {MESSAGES_LAT},
v AS (SELECT facility, latency_seconds AS x FROM lat WHERE latency_seconds IS NOT NULL),
r AS (SELECT facility, x, row_number() OVER (PARTITION BY facility ORDER BY x) - 1 AS i,
             count(*) OVER (PARTITION BY facility) AS n FROM v),
p AS (SELECT DISTINCT facility, n, CAST(0.95 AS DOUBLE) * (n - 1) AS pos FROM r),
q AS (
  SELECT p.facility, p.n,
    CASE WHEN lo.x = hi.x THEN lo.x ELSE (ceil(p.pos) - p.pos) * lo.x + (p.pos - floor(p.pos)) * hi.x END AS p95
  FROM p
  JOIN r lo ON lo.facility IS NOT DISTINCT FROM p.facility AND lo.i = floor(p.pos)
  JOIN r hi ON hi.facility IS NOT DISTINCT FROM p.facility AND hi.i = ceil(p.pos))
SELECT facility, n AS messages, p95 AS p95_seconds, p95 < 45 AS within_target FROM q"""

NORMALIZE_CODES = f"""SELECT 'facility' AS column_name, facility AS raw_value, {_f(CODE, 'facility')} AS normalized_value, count(*) AS rows FROM encounters GROUP BY facility
UNION ALL SELECT 'encounter_type', encounter_type, {_f(TITLE, 'encounter_type')}, count(*) FROM encounters GROUP BY encounter_type
UNION ALL SELECT 'status', status, {_f(CODE, 'status')}, count(*) FROM encounters GROUP BY status"""

PARSE_EVENT_TIMES = f"""SELECT event_time AS raw_value, {_f(EVENT_TIME, 'event_time')} AS parsed,
  CAST({_f(EVENT_TIME, 'event_time')} AS DATE) AS event_date, count(*) AS rows
FROM encounters GROUP BY event_time"""

PARSE_MONEY_AMOUNTS = f"""SELECT 'claims' AS feed, claim_amount AS raw_value, CAST(round({_f(AMOUNT, 'claim_amount')}, 2) AS DOUBLE) AS amount, count(*) AS rows
FROM claims GROUP BY claim_amount
UNION ALL
SELECT 'billing', billed_amount, CAST(round({_f(AMOUNT, 'billed_amount')}, 2) AS DOUBLE), count(*) FROM billing GROUP BY billed_amount"""

_DUP = """SELECT '{feed}' AS feed, {key} AS key_value, count(*) AS rows, count(DISTINCT {row}) AS versions
FROM {feed} GROUP BY {key} HAVING count(*) >= 2"""

DUPLICATE_KEY_REPORT = " UNION ALL ".join(
    _DUP.format(feed=f, key=k, row=f"row({cols})")
    for f, k, cols in (
        ("encounters", "encounter_id", "encounter_id, patient_id, event_time, facility, encounter_type, provider_id, status"),
        ("claims", "claim_id", "claim_id, patient_id, claim_amount, claim_status"),
        ("billing", "bill_id", "bill_id, patient_id, billed_amount"),
        ("labs", "lab_id", "lab_id, patient_id, test_name, result_value"),
    )
)

_ORPHAN = """SELECT '{feed}' AS feed, count(*) AS rows, count(*) FILTER (WHERE patient_id IS NULL) AS null_patient_rows,
  count(*) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM demographics)) AS orphan_rows,
  count(DISTINCT patient_id) FILTER (WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM demographics)) AS orphan_patients
FROM {src}"""

ORPHAN_FACT_REPORT = f"WITH {CLEAN} " + " UNION ALL ".join(
    _ORPHAN.format(feed=f, src=s) for f, s in (("encounters", "clean"), ("claims", "claims"), ("billing", "billing"), ("labs", "labs"))
)

IDENTITY_CTES = """k AS (
  SELECT patient_id, regexp_replace(ssn, '[^0-9]', '', 'g') AS s,
         lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS n, date_of_birth AS b
  FROM demographics),
e AS (
  SELECT x.patient_id AS a, y.patient_id AS b FROM k x JOIN k y ON x.s = y.s AND length(x.s) = 9
  UNION
  SELECT x.patient_id, y.patient_id FROM k x JOIN k y ON x.n = y.n AND x.n <> '' AND x.b = y.b),
reach(node, label) AS (
  SELECT patient_id, patient_id FROM demographics
  UNION
  SELECT e.b, r.label FROM reach r JOIN e ON r.node = e.a),
c AS (SELECT node AS patient_id, min(label) AS cluster_id FROM reach GROUP BY node)"""

PATIENT_IDENTITY_LINKS = f"""WITH RECURSIVE {IDENTITY_CTES}
SELECT patient_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c"""

IDENTITY_PATIENT_360 = f"""WITH RECURSIVE {IDENTITY_CTES},
ids AS (SELECT patient_id, cluster_id FROM c),
{MERGED},
ea AS (
  SELECT i.cluster_id, count(*) AS n, max(m.event_time) AS last_encounter, count(DISTINCT m.facility) AS f,
         count(DISTINCT m.provider_id) AS p
  FROM merged m JOIN ids i ON m.patient_id = i.patient_id GROUP BY 1),
ic AS (
  SELECT i.cluster_id, count(*) AS n, sum({_f(AMOUNT, 'x.claim_amount')}) AS amount
  FROM claims x JOIN ids i ON x.patient_id = i.patient_id GROUP BY 1),
il AS (SELECT i.cluster_id, count(*) AS n FROM labs x JOIN ids i ON x.patient_id = i.patient_id GROUP BY 1),
sp AS (SELECT cluster_id, count(*) AS patients FROM ids GROUP BY 1)
SELECT sp.cluster_id, sp.patients, CAST(coalesce(ea.n, 0) AS BIGINT) AS total_encounters, ea.last_encounter,
       CAST(coalesce(ea.f, 0) AS BIGINT) AS facilities_visited, CAST(coalesce(ea.p, 0) AS BIGINT) AS providers_seen,
       CAST(coalesce(ic.n, 0) AS BIGINT) AS total_claims, {_f(MONEY, 'ic.amount')} AS total_claim_amount,
       CAST(coalesce(il.n, 0) AS BIGINT) AS total_labs
FROM sp LEFT JOIN ea ON sp.cluster_id = ea.cluster_id LEFT JOIN ic ON sp.cluster_id = ic.cluster_id
LEFT JOIN il ON sp.cluster_id = il.cluster_id"""

# Stream jobs: the final sink contents.

STREAM_BATCH_METRICS = "SELECT message_type, count(*) AS messages FROM hl7_messages GROUP BY message_type"

STREAM_DEDUP_MESSAGES = """SELECT message_id, event_time, patient_id, message_type, facility, timezone('UTC', received_at) AS received_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, source_file NULLS FIRST, event_time NULLS FIRST,
  patient_id NULLS FIRST, message_type NULLS FIRST, facility NULLS FIRST) AS rn FROM hl7_messages)
WHERE rn = 1"""

STREAM_MESSAGES_PER_MINUTE = f"""WITH t AS (SELECT message_id, message_type, {_f(MESSAGE_TIME, 'event_time')} AS ts FROM hl7_messages)
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, message_type, count(DISTINCT message_id) AS messages
FROM t WHERE ts IS NOT NULL GROUP BY ALL"""

STREAM_PATIENT_LAST_SEEN = f"""WITH t AS (
  SELECT DISTINCT message_id, patient_id, message_type, facility, {_f(MESSAGE_TIME, 'event_time')} AS ts FROM hl7_messages),
v AS (SELECT * FROM t WHERE patient_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ts DESC, message_id DESC, message_type DESC NULLS LAST,
             facility DESC NULLS LAST) AS rn,
             count(DISTINCT message_id) OVER (PARTITION BY patient_id) AS messages FROM v)
SELECT patient_id, ts AS last_event_time, message_type AS last_message_type, facility AS last_facility, messages
FROM r WHERE rn = 1"""

STREAM_INVALID_MESSAGES = f"""WITH r AS (
  SELECT message_id, timezone('UTC', received_at) AS received_at, source_file,
    CASE WHEN {_f(MESSAGE_TIME, 'event_time')} IS NULL THEN 'bad_event_time'
         WHEN patient_id IS NULL OR patient_id = '' THEN 'missing_patient'
         WHEN upper(trim(message_type, ' ')) IS NULL OR upper(trim(message_type, ' ')) NOT IN ('ADT', 'ORU', 'ORM') THEN 'unknown_type'
    END AS reason
  FROM hl7_messages)
SELECT * FROM r WHERE reason IS NOT NULL"""

STREAM_LATENCY_PER_HOUR = f"""WITH {MESSAGES_LAT}
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS messages,
  count(*) FILTER (WHERE latency_seconds > 600) AS late_messages, max(latency_seconds) AS max_latency_seconds
FROM lat GROUP BY 1"""

STREAM_RISK_ALERTS = HIGH_RISK_ALERTS

CLAIM_DENIAL_RATE_BY_SPECIALTY = f"""WITH {CLEAN}, c AS (SELECT DISTINCT * FROM claims),
reached AS (
  SELECT DISTINCT l.claim_id, {_f(CODE, 'p.specialty')} AS specialty
  FROM claim_encounters l JOIN clean e ON e.encounter_id = l.encounter_id JOIN providers p ON p.provider_id = e.provider_id
  WHERE p.specialty IS NOT NULL)
SELECT r.specialty, count(*) AS claims, count(*) FILTER (WHERE {_f(CODE, 'c.claim_status')} = 'DENIED') AS denied_claims,
       count(*) FILTER (WHERE {_f(CODE, 'c.claim_status')} = 'DENIED') / count(*) AS denial_rate
FROM c LEFT JOIN reached r ON r.claim_id = c.claim_id GROUP BY r.specialty"""

UNCLAIMED_ENCOUNTERS = f"""WITH {MERGED}
SELECT {ENC_COLS} FROM merged m
WHERE coalesce({_f(CODE, 'status')} <> 'CANCELLED', true) AND NOT EXISTS (
  SELECT 1 FROM claim_encounters l JOIN claims c ON c.claim_id = l.claim_id WHERE l.encounter_id = m.encounter_id)"""

FACILITY_VOLUME_ANOMALIES = f"""WITH {CLEAN},
days AS (
  SELECT facility, CAST(unnest(generate_series(min(event_date), (SELECT max(event_date) FROM clean WHERE facility IS NOT NULL), INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM clean WHERE facility IS NOT NULL GROUP BY facility),
v AS (
  SELECT d.facility, d.event_date, count(c.encounter_id) AS n
  FROM days d LEFT JOIN clean c ON c.facility = d.facility AND c.event_date = d.event_date GROUP BY ALL)
SELECT a.facility, a.event_date, a.n AS encounters, avg(b.n) AS expected,
       CASE WHEN (28 * a.n - sum(b.n)) ** 2 > 9 * (28 * sum(b.n * b.n) - sum(b.n) ** 2) THEN 'ALERT' ELSE 'OK' END AS status
FROM v a JOIN v b ON a.facility = b.facility AND b.event_date BETWEEN a.event_date - 28 AND a.event_date - 1
GROUP BY a.facility, a.event_date, a.n HAVING count(*) = 28"""

ADT_ENCOUNTER_RECONCILIATION = f"""WITH {CLEAN},
m AS (
  SELECT DISTINCT message_id, patient_id, {_f(CODE, 'facility')} AS facility, {_f(MESSAGE_TIME, 'event_time')} AS sent
  FROM hl7_messages WHERE {_f(CODE, 'message_type')} = 'ADT'),
k AS (
  SELECT *, EXISTS (
    SELECT 1 FROM clean e WHERE e.patient_id = m.patient_id AND e.facility = m.facility
      AND e.event_time BETWEEN m.sent - INTERVAL 24 HOUR AND m.sent + INTERVAL 24 HOUR) AS covered
  FROM m WHERE sent IS NOT NULL)
SELECT facility, CAST(sent AS DATE) AS message_date, count(*) AS messages, count(*) FILTER (WHERE NOT covered) AS uncovered
FROM k GROUP BY ALL"""

# Without the patient key, which depends on a secret.
RELEASED_ENCOUNTERS = f"""WITH {MERGED},
people AS (
  SELECT patient_id, {_f(CODE, 'any_value(sex)')} AS sex, CAST(coalesce(
    nullif(regexp_extract(any_value(date_of_birth), '^([0-9]{{4}})(-[0-9]{{2}}-[0-9]{{2}})?$', 1), ''),
    nullif(regexp_extract(any_value(date_of_birth), '^[0-9]{{2}}/[0-9]{{2}}/([0-9]{{4}})$', 1), '')) AS INTEGER) AS birth_year
  FROM demographics GROUP BY patient_id HAVING count(*) = 1),
rows_ AS (SELECT m.*, p.sex, p.birth_year FROM merged m JOIN people p ON p.patient_id = m.patient_id),
shared AS (SELECT sex, birth_year, count(DISTINCT patient_id) AS n FROM rows_ GROUP BY sex, birth_year)
SELECT CASE WHEN s.n >= 5 THEN r.sex END AS sex, CASE WHEN s.n >= 5 THEN r.birth_year END AS birth_year,
       CAST(date_trunc('month', event_date) AS DATE) AS event_month, {_f(CODE, 'facility')} AS facility, {_f(TITLE, 'encounter_type')} AS encounter_type
FROM rows_ r JOIN shared s ON s.sex IS NOT DISTINCT FROM r.sex AND s.birth_year IS NOT DISTINCT FROM r.birth_year"""


ENCOUNTER_ACTIVITY_REPORT = f"""WITH {MERGED},
n AS (SELECT {_f(CODE, 'facility')} AS facility, {_f(TITLE, 'encounter_type')} AS encounter_type,
             CAST(date_trunc('month', event_date) AS DATE) AS month, patient_id FROM merged),
s(by_facility, by_type, by_month) AS (SELECT * FROM (VALUES (true), (false)) a, (VALUES (true), (false)) b, (VALUES (true), (false)) c),
g AS (SELECT s.*, patient_id, CASE WHEN by_facility THEN facility END AS facility, CASE WHEN by_type THEN encounter_type END AS encounter_type,
             CASE WHEN by_month THEN month END AS month FROM n, s)
SELECT facility, encounter_type, month, by_facility, by_type, by_month, count(*) AS encounters, count(DISTINCT patient_id) AS patients
FROM g GROUP BY facility, encounter_type, month, by_facility, by_type, by_month"""

ENCOUNTER_NEWEST_RESULT = f"""WITH {MERGED},
r AS (SELECT message_id, patient_id, min(timezone('UTC', received_at)) AS received_at FROM hl7_messages
      WHERE {_f(CODE, 'message_type')} = 'ORU' GROUP BY message_id, patient_id),
m AS (SELECT e.encounter_id, max((r.received_at, r.message_id)) AS newest FROM merged e
      JOIN r ON r.patient_id = e.patient_id AND r.received_at <= e.event_time GROUP BY e.encounter_id)
SELECT e.encounter_id, e.patient_id, e.event_time, m.newest[2] AS result_message_id, m.newest[1] AS result_received_at
FROM merged e LEFT JOIN m ON m.encounter_id = e.encounter_id"""

OUTAGE_IMPACT = f"""WITH {CLEAN},
w AS (SELECT DISTINCT service, timezone('UTC', window_start) AS s, window_minutes, coalesce(uptime_minutes, 0) AS up FROM uptime_log),
d AS (SELECT service, s, s + window_minutes * INTERVAL 1 MINUTE AS e, window_minutes - up AS lost FROM w WHERE window_minutes > 0 AND up < window_minutes),
b AS (SELECT *, NOT EXISTS (SELECT 1 FROM d o WHERE o.service = d.service AND o.s < d.s AND o.e >= d.s) AS starts FROM d),
i AS (SELECT *, (SELECT max(o.s) FROM b o WHERE o.starts AND o.service = b.service AND o.s <= b.s) AS outage FROM b),
o AS (SELECT service, outage AS outage_start, max(e) AS outage_end, CAST(sum(lost) AS DOUBLE) AS lost_minutes FROM i GROUP BY service, outage)
SELECT o.*, count(c.encounter_id) AS encounters, count(DISTINCT c.patient_id) AS patients
FROM o LEFT JOIN clean c ON c.event_time >= o.outage_start AND c.event_time < o.outage_end
  AND (c.facility = o.service OR NOT regexp_full_match(o.service, 'HOSP[0-9]{{3}}'))
GROUP BY ALL"""

_PANEL_TESTS = ("CBC", "Lipid Panel", "HbA1c", "Metabolic Panel", "Troponin")
_PANEL_COLUMNS = ", ".join(
    f"count(l.result_value) FILTER (WHERE l.test_name = '{t}') AS {n}_results, avg(l.result_value) FILTER (WHERE l.test_name = '{t}') AS {n}_mean"
    for t, n in ((t, t.lower().replace(" ", "_")) for t in _PANEL_TESTS)
)
PATIENT_LAB_PANEL = f"""WITH l AS ({SILVER_LABS_TYPED})
SELECT d.patient_id, {_PANEL_COLUMNS} FROM demographics d LEFT JOIN l ON l.patient_id = d.patient_id GROUP BY d.patient_id"""

RISK_SCORE_VALIDATION = f"""WITH {SCORED},
p AS (SELECT s.risk_score, s.risk_tier, o.deteriorated FROM scored_tier s
      JOIN (SELECT DISTINCT patient_id, deteriorated FROM care_outcomes) o ON o.patient_id = s.patient_id),
t AS (SELECT DISTINCT risk_score, risk_tier FROM p)
SELECT t.risk_score, t.risk_tier, count(*) AS flagged, count(*) FILTER (WHERE deteriorated = 1) AS caught,
       count(*) FILTER (WHERE deteriorated = 1) / count(*) AS precision,
       count(*) FILTER (WHERE deteriorated = 1) / nullif((SELECT count(*) FROM p WHERE deteriorated = 1), 0) AS recall
FROM t JOIN p ON p.risk_score >= t.risk_score GROUP BY t.risk_score, t.risk_tier"""

TIMED_MESSAGES = f"""timed AS (
  SELECT * FROM (SELECT message_id, patient_id, facility, {_f(CODE, 'message_type')} AS message_type, {_f(MESSAGE_TIME, 'event_time')} AS ts,
                        timezone('UTC', received_at) AS received_at FROM hl7_messages)
  WHERE patient_id IS NOT NULL AND received_at <= ts + INTERVAL 24 HOUR)"""

STREAM_ADMISSION_RESULTS = f"""WITH {TIMED_MESSAGES},
a AS (SELECT DISTINCT message_id, patient_id, facility, ts AS admitted_at FROM timed WHERE message_type = 'ADT')
SELECT a.*, min(r.ts) AS first_result_at
FROM a LEFT JOIN timed r ON r.message_type = 'ORU' AND r.patient_id = a.patient_id AND r.ts BETWEEN a.admitted_at AND a.admitted_at + INTERVAL 24 HOUR
GROUP BY ALL"""

STREAM_SILENT_FACILITIES = f"""WITH s AS (
  SELECT {_f(CODE, 'facility')} AS facility, timezone('UTC', received_at) AS seen FROM hl7_messages),
n AS (SELECT *, coalesce(lead(seen) OVER (PARTITION BY facility ORDER BY seen), (SELECT max(seen) FROM s)) AS next FROM s)
SELECT facility, seen AS last_message_at, seen + INTERVAL 6 HOUR AS alert_at FROM n WHERE facility IS NOT NULL AND next > seen + INTERVAL 6 HOUR"""

STREAM_PATIENT_BURSTS = f"""WITH {TIMED_MESSAGES},
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY patient_id ORDER BY ts) >= INTERVAL 60 MINUTE, true) AS starts FROM timed),
b AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY patient_id ORDER BY ts) AS burst FROM g)
SELECT patient_id, min(ts) AS burst_start, max(ts) AS burst_end, count(DISTINCT message_id) AS messages, count(DISTINCT facility) AS facilities
FROM b GROUP BY patient_id, burst"""
