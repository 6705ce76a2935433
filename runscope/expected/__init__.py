"""What the deterministic queries return, stated as plain SQL over the exported tables.

Each constant is one self-contained DuckDB query over views named like the tables, with
the same default parameters as the matching job in ``runscope.jobs``. Tests run both and
compare the rows; the SQL is a second, independent statement of each query's meaning.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-05-01 00:00:00+00'"

# Current record of each run: newest update, then a final status, then the longest duration
# (the remaining keys only make ties between different rows deterministic).
CURRENT_RUNS = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY last_updated DESC NULLS LAST,
        (status IN ('Succeeded', 'Failed', 'Cancelled')) DESC, duration_ms DESC NULLS LAST,
        status ASC NULLS LAST, run_end DESC NULLS LAST, run_start DESC NULLS LAST,
        message ASC NULLS LAST, parameters ASC NULLS LAST, run_group_id ASC NULLS LAST,
        pipeline_name ASC NULLS LAST, is_latest DESC NULLS LAST, annotations ASC NULLS LAST) AS rn
    FROM pipeline_runs) t
  WHERE rn = 1)"""

RUN_MEASURES = """count(*) AS total_runs,
  count(*) FILTER (WHERE status = 'Succeeded') AS successful_runs,
  count(*) FILTER (WHERE status = 'Failed') AS failed_runs,
  coalesce(avg(nullif(duration_ms, 0)), 0.0) AS average_duration_ms,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE count(*) FILTER (WHERE status = 'Succeeded') / count(*) * 100.0 END AS success_rate"""

UNIQUE_ACTIVITIES = "acts AS (SELECT DISTINCT * FROM activity_runs)"
UNIQUE_UPDATES = """upd AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY run_id) AS rn FROM run_updates) t WHERE rn = 1)"""


def _utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _ms(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 1000) AS BIGINT)"


RUN_METRICS = f"""WITH {CURRENT_RUNS}
SELECT {RUN_MEASURES}
FROM cur WHERE last_updated >= {AS_OF} - INTERVAL 7 DAY"""

RUN_METRICS_BY_NAME = f"""WITH {CURRENT_RUNS}
SELECT pipeline_name, {RUN_MEASURES}
FROM cur WHERE last_updated >= {AS_OF} - INTERVAL 7 DAY GROUP BY pipeline_name"""

DAILY_RUN_METRICS = f"""WITH {CURRENT_RUNS}
SELECT pipeline_name, {_utc_day('last_updated')} AS day, {RUN_MEASURES}
FROM cur WHERE last_updated IS NOT NULL GROUP BY 1, 2"""

ROLLING_RUN_METRICS = f"""WITH {CURRENT_RUNS},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
x AS (SELECT pipeline_name, {_utc_day('last_updated')} AS d, status, duration_ms FROM cur WHERE last_updated IS NOT NULL)
SELECT x.pipeline_name, days.day, {RUN_MEASURES}
FROM days JOIN x ON x.d BETWEEN days.day - 6 AND days.day GROUP BY 1, 2"""

ACTIVE_RUNS = f"""WITH {CURRENT_RUNS}
SELECT run_id, pipeline_name, status, run_start, last_updated FROM cur
WHERE status IN ('InProgress', 'Queued', 'Cancelling')"""

STUCK_RUNS = f"""WITH {CURRENT_RUNS}
SELECT run_id, pipeline_name, status, last_updated,
  (epoch_us({AS_OF}) - epoch_us(last_updated)) / 3600000000.0 AS idle_hours
FROM cur WHERE status IN ('InProgress', 'Queued', 'Cancelling')
  AND (last_updated IS NULL OR last_updated < {AS_OF} - INTERVAL 6 HOUR)"""

RECENT_FAILED_RUNS = f"""WITH {CURRENT_RUNS}
SELECT row_number() OVER (ORDER BY last_updated DESC, run_id) AS position, run_id, pipeline_name, last_updated, message
FROM cur WHERE status = 'Failed' AND last_updated >= {AS_OF} - INTERVAL 24 HOUR"""

LATEST_RUNS = f"""WITH {CURRENT_RUNS}
SELECT row_number() OVER (ORDER BY run_start DESC NULLS LAST, run_id) AS position, run_id, status, run_start, duration_ms
FROM cur WHERE pipeline_name = 'sync_ledger_hourly'
QUALIFY position <= 10"""

LATEST_RUNS_ALL = f"""WITH {CURRENT_RUNS}
SELECT pipeline_name, row_number() OVER (PARTITION BY pipeline_name ORDER BY run_start DESC NULLS LAST, run_id) AS position,
  run_id, status, run_start
FROM cur QUALIFY position <= 10"""

FILTER_RUNS = f"""WITH {CURRENT_RUNS}
SELECT run_id, pipeline_name, status, run_start, duration_ms, last_updated FROM cur
WHERE pipeline_name IN ('sync_ledger_hourly') AND status <> 'Succeeded'"""

RUNS_IN_WINDOW = f"""WITH {CURRENT_RUNS}
SELECT run_id, pipeline_name, status, last_updated FROM cur
WHERE last_updated BETWEEN TIMESTAMPTZ '2026-04-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-07 23:59:59+00'"""

ORDER_RUNS = f"""WITH {CURRENT_RUNS}
SELECT row_number() OVER (ORDER BY status ASC NULLS LAST, run_start DESC NULLS LAST, run_id) AS position,
  run_id, pipeline_name, status, run_start, last_updated FROM cur"""

PAGE_RUNS = f"""WITH {CURRENT_RUNS}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY status ASC NULLS LAST, run_start DESC NULLS LAST, run_id) AS position,
    run_id, pipeline_name, status, run_start FROM cur) t
WHERE position BETWEEN 101 AND 200"""

QUERY_RUNS = f"""WITH {CURRENT_RUNS}
SELECT row_number() OVER (ORDER BY last_updated DESC NULLS LAST, run_id) AS position,
  run_id, pipeline_name, status, last_updated FROM cur
WHERE status IN ('Failed', 'Cancelled') AND last_updated >= TIMESTAMPTZ '2026-04-24 00:00:00+00'"""

GET_RUN = f"""WITH {CURRENT_RUNS}
SELECT run_id, pipeline_name, status, run_start, run_end, duration_ms, message, last_updated, run_group_id, is_latest
FROM cur WHERE run_id IN (SELECT run_id FROM api_errors)"""

HOURLY_RUN_VOLUME = f"""WITH {CURRENT_RUNS}
SELECT date_trunc('hour', timezone('UTC', run_start)) AS hour, status, count(*) AS runs
FROM cur WHERE run_start IS NOT NULL GROUP BY 1, 2"""

DURATION_PERCENTILES = f"""WITH {CURRENT_RUNS},
s AS (SELECT pipeline_name, duration_ms,
        row_number() OVER (PARTITION BY pipeline_name ORDER BY duration_ms) AS i,
        count(*) OVER (PARTITION BY pipeline_name) AS n
      FROM cur WHERE status = 'Succeeded' AND duration_ms IS NOT NULL)
SELECT pipeline_name, max(n) AS runs,
  min(duration_ms) FILTER (WHERE i >= ceil(n * 0.5)) AS p50_ms,
  min(duration_ms) FILTER (WHERE i >= ceil(n * 0.9)) AS p90_ms,
  min(duration_ms) FILTER (WHERE i >= ceil(n * 0.99)) AS p99_ms
FROM s GROUP BY pipeline_name"""

DURATION_ANOMALIES = f"""WITH {CURRENT_RUNS},
ok AS (SELECT run_id, pipeline_name, duration_ms FROM cur WHERE status = 'Succeeded' AND duration_ms > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY duration_ms) AS i,
        count(*) OVER (PARTITION BY pipeline_name) AS n FROM ok),
med AS (SELECT pipeline_name, min(duration_ms) FILTER (WHERE i >= ceil(n / 2.0)) AS m FROM r
        GROUP BY pipeline_name HAVING max(n) >= 20),
dev AS (SELECT ok.pipeline_name, abs(ok.duration_ms - med.m) AS a FROM ok JOIN med USING (pipeline_name)),
dr AS (SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY a) AS i,
         count(*) OVER (PARTITION BY pipeline_name) AS n FROM dev),
mad AS (SELECT pipeline_name, min(a) FILTER (WHERE i >= ceil(n / 2.0)) AS d FROM dr GROUP BY pipeline_name)
SELECT ok.run_id, ok.pipeline_name, ok.duration_ms, med.m AS median_ms, mad.d AS deviation_ms,
  ok.duration_ms / med.m AS ratio
FROM ok JOIN med USING (pipeline_name) JOIN mad USING (pipeline_name)
WHERE ok.duration_ms > med.m + 5 * greatest(mad.d, 1)"""

SLA_BREACHES = f"""WITH {CURRENT_RUNS}
SELECT run_id, pipeline_name, status, duration_ms, 3600000 AS limit_ms, duration_ms - 3600000 AS over_ms
FROM cur WHERE status IN ('Succeeded', 'Failed', 'Cancelled') AND duration_ms > 3600000"""

TRUNCATE_MESSAGES = f"""WITH {CURRENT_RUNS}
SELECT run_id,
  CASE WHEN length(message) > 1000 THEN substr(message, 1, 1000) || '... (truncated)' ELSE message END AS message,
  coalesce(length(message) > 1000, false) AS truncated
FROM cur"""

FAILURE_STREAKS = f"""WITH {CURRENT_RUNS},
r AS (SELECT pipeline_name, run_id, run_start, status = 'Failed' AS f,
        row_number() OVER (PARTITION BY pipeline_name ORDER BY run_start, run_id) AS i,
        row_number() OVER (PARTITION BY pipeline_name, status = 'Failed' ORDER BY run_start, run_id) AS fi,
        count(*) OVER (PARTITION BY pipeline_name) AS n
      FROM cur WHERE run_start IS NOT NULL),
isl AS (SELECT pipeline_name, i - fi AS g, count(*) AS len, arg_min(run_start, i) AS start, max(i) AS last_i, max(n) AS n
        FROM r WHERE f GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY len DESC, start) AS k FROM isl)
SELECT p.pipeline_name, coalesce(b.len, 0) AS longest_streak, b.start AS longest_streak_start,
  coalesce(c.len, 0) AS current_streak
FROM (SELECT DISTINCT pipeline_name FROM r) p
LEFT JOIN best b ON b.pipeline_name = p.pipeline_name AND b.k = 1
LEFT JOIN isl c ON c.pipeline_name = p.pipeline_name AND c.last_i = c.n"""

RERUN_OUTCOMES = f"""WITH {CURRENT_RUNS},
g AS (SELECT *,
        row_number() OVER (PARTITION BY run_group_id ORDER BY run_start ASC NULLS LAST, run_id ASC) AS fa,
        row_number() OVER (PARTITION BY run_group_id ORDER BY run_start DESC NULLS FIRST, run_id DESC) AS la
      FROM cur WHERE run_group_id IS NOT NULL)
SELECT run_group_id, max(pipeline_name) FILTER (WHERE fa = 1) AS pipeline_name, count(*) AS attempts,
  max(status) FILTER (WHERE fa = 1) AS first_status, max(status) FILTER (WHERE la = 1) AS final_status,
  coalesce(max(status) FILTER (WHERE fa = 1) = 'Failed' AND max(status) FILTER (WHERE la = 1) = 'Succeeded', false)
    AS recovered
FROM g GROUP BY run_group_id"""

RUNS_WITHOUT_ACTIVITIES = f"""WITH {CURRENT_RUNS}
SELECT run_id, pipeline_name, status, run_start FROM cur
WHERE status <> 'Queued' AND run_id NOT IN (SELECT pipeline_run_id FROM activity_runs)"""

TRIGGER_LINKS = """links AS (
  SELECT trigger_run_id, trigger_name, trigger_type, trigger_run_timestamp, status,
         unnest(map_keys(triggered_pipelines)) AS pipeline_name, unnest(map_values(triggered_pipelines)) AS run_id
  FROM trigger_runs WHERE cardinality(triggered_pipelines) > 0
  UNION ALL
  SELECT trigger_run_id, trigger_name, trigger_type, trigger_run_timestamp, status, NULL, NULL
  FROM trigger_runs WHERE triggered_pipelines IS NULL OR cardinality(triggered_pipelines) = 0)"""

INGEST_TRIGGER_EXPORTS = f"""WITH {TRIGGER_LINKS}
SELECT trigger_run_id, trigger_name, trigger_type, trigger_run_timestamp, status, pipeline_name, run_id FROM links"""

TRIGGER_HISTORY = f"""WITH {CURRENT_RUNS}, {TRIGGER_LINKS}
SELECT l.trigger_run_id, l.trigger_name, l.trigger_type, l.trigger_run_timestamp, l.status, l.pipeline_name, l.run_id,
  c.status AS run_status
FROM links l LEFT JOIN cur c ON c.run_id = l.run_id"""

TRIGGER_RUN_RECONCILIATION = f"""WITH {CURRENT_RUNS}, {TRIGGER_LINKS}
SELECT l.trigger_run_id, l.trigger_name, l.pipeline_name, l.run_id,
  CASE WHEN l.pipeline_name IS NULL AND l.run_id IS NULL THEN 'nothing_started'
       WHEN c.run_id IS NULL THEN 'missing_run'
       WHEN c.pipeline_name IS DISTINCT FROM l.pipeline_name THEN 'name_mismatch'
       ELSE 'started' END AS outcome,
  CASE WHEN c.run_id IS NOT NULL THEN {_ms('c.run_start', 'l.trigger_run_timestamp')} END AS start_delay_ms
FROM links l LEFT JOIN cur c ON c.run_id = l.run_id"""

TRIGGER_START_LATENCY = f"""WITH {CURRENT_RUNS}, {TRIGGER_LINKS},
d AS (SELECT l.trigger_name, {_ms('c.run_start', 'l.trigger_run_timestamp')} AS delay
      FROM links l JOIN cur c ON c.run_id = l.run_id
      WHERE c.run_start IS NOT NULL AND l.trigger_run_timestamp IS NOT NULL)
SELECT trigger_name, count(*) AS starts, avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms
FROM d GROUP BY trigger_name"""

IDLE_DEFINITIONS = """SELECT a.name, max(r.last_updated) AS last_update
FROM artifacts a LEFT JOIN pipeline_runs r ON r.pipeline_name = a.name
WHERE a.kind = 'pipelines'
GROUP BY a.name
HAVING coalesce(max(r.last_updated) >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 30 DAY, false) = false"""

UNCATALOGED_RUN_NAMES = """SELECT r.pipeline_name, count(DISTINCT r.run_id) AS runs,
  (SELECT min(a.name) FROM artifacts a WHERE a.kind = 'pipelines' AND lower(a.name) = lower(r.pipeline_name))
    AS case_match
FROM pipeline_runs r
WHERE r.pipeline_name NOT IN (SELECT name FROM artifacts WHERE kind = 'pipelines')
GROUP BY r.pipeline_name"""

CURRENT_RUN_STATE = f"""WITH {UNIQUE_UPDATES}
SELECT run_id, pipeline_name, run_group_id, status, run_start, run_end, duration_ms, message, last_updated, seq,
  status IN ('InProgress', 'Queued', 'Cancelling') AS is_active
FROM upd QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY last_updated DESC NULLS LAST, seq DESC) = 1"""

LATE_UPDATES = f"""WITH {UNIQUE_UPDATES},
w AS (SELECT *, max(last_updated) OVER (PARTITION BY run_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM upd)
SELECT seq, run_id, status, last_updated, ingested_at, {_ms('newest_before', 'last_updated')} AS behind_ms
FROM w WHERE newest_before > last_updated"""

STATUS_REGRESSIONS = f"""WITH {UNIQUE_UPDATES},
w AS (SELECT *, lag(status) OVER (PARTITION BY run_id ORDER BY seq) AS prev FROM upd),
f AS (SELECT *, coalesce(prev IN ('Succeeded', 'Failed', 'Cancelled') AND status <> prev, false) AS reg FROM w)
SELECT run_id, arg_min(pipeline_name, seq) AS pipeline_name, count(*) FILTER (WHERE reg) AS regressions,
  min(seq) FILTER (WHERE reg) AS first_regression_seq
FROM f GROUP BY run_id HAVING count(*) FILTER (WHERE reg) > 0"""

STATUS_TRANSITIONS = f"""WITH {UNIQUE_UPDATES},
w AS (SELECT *, lag(status) OVER (PARTITION BY run_id ORDER BY last_updated ASC NULLS FIRST, seq) AS from_status
      FROM upd)
SELECT pipeline_name, from_status, status AS to_status, count(*) AS transitions
FROM w WHERE from_status IS NOT NULL AND from_status <> status GROUP BY 1, 2, 3"""

ACTIVITY_METRICS_BY_TYPE = f"""WITH {UNIQUE_ACTIVITIES}
SELECT activity_type, count(*) AS executions,
  count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
  count(*) FILTER (WHERE status = 'Failed') AS failed,
  count(*) FILTER (WHERE status = 'Skipped') AS skipped,
  count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
  coalesce(avg(nullif(duration_ms, 0)), 0.0) AS average_duration_ms,
  count(*) FILTER (WHERE status = 'Failed') / count(*) * 100.0 AS failure_rate
FROM acts GROUP BY activity_type"""

ACTIVITY_FAILURE_HOTSPOTS = f"""WITH {UNIQUE_ACTIVITIES},
g AS (SELECT pipeline_name, activity_name, count(*) FILTER (WHERE status = 'Failed') AS failures,
        count(*) AS executions FROM acts GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY failures DESC, pipeline_name, activity_name) AS position,
  pipeline_name, activity_name, failures, executions, failures / executions * 100.0 AS failure_rate
FROM g WHERE failures > 0 QUALIFY position <= 20"""

LINKED_SERVICE_FAILURE_RATES = f"""WITH {UNIQUE_ACTIVITIES}
SELECT linked_service_name, count(*) AS executions, count(*) FILTER (WHERE status = 'Failed') AS failures,
  count(*) FILTER (WHERE status = 'Failed') / count(*) * 100.0 AS failure_rate,
  count(DISTINCT pipeline_name) AS pipelines
FROM acts WHERE linked_service_name IS NOT NULL GROUP BY 1"""

SKIPPED_AFTER_FAILURE = f"""WITH {UNIQUE_ACTIVITIES},
s AS (SELECT pipeline_run_id, count(*) AS n FROM acts WHERE status = 'Skipped' GROUP BY 1)
SELECT a.pipeline_name, a.activity_name, count(*) AS failures, coalesce(sum(s.n), 0) AS skipped,
  coalesce(sum(s.n), 0) / count(*) AS mean_skipped
FROM acts a LEFT JOIN s ON s.pipeline_run_id = a.pipeline_run_id
WHERE a.status = 'Failed' GROUP BY 1, 2"""

ORPHAN_ACTIVITY_RUNS = """SELECT activity_run_id, min(pipeline_run_id) AS pipeline_run_id, min(pipeline_name) AS pipeline_name
FROM activity_runs WHERE pipeline_run_id NOT IN (SELECT run_id FROM pipeline_runs WHERE run_id IS NOT NULL)
GROUP BY activity_run_id"""

RUN_ACTIVITIES = f"""WITH {CURRENT_RUNS}, {UNIQUE_ACTIVITIES}
SELECT activity_run_id, pipeline_run_id, activity_name, activity_type, status, activity_run_start, duration_ms
FROM acts WHERE pipeline_run_id IN (SELECT run_id FROM cur WHERE status = 'Failed')
  AND activity_run_start BETWEEN TIMESTAMPTZ '2026-04-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-30 23:59:59+00'"""

CLASSIFIED = """c AS (SELECT *,
  CASE WHEN error_class = 'api' THEN 'api' WHEN error_class = 'auth' THEN 'auth'
       WHEN error_class = 'config' THEN 'config'
       WHEN net_code IN ('ENOTFOUND', 'ECONNREFUSED') THEN 'network'
       WHEN net_code = 'ETIMEDOUT' OR contains(message, 'timeout') THEN 'timeout'
       ELSE 'generic' END AS category FROM api_errors),
k AS (SELECT *,
  CASE WHEN (category = 'api' AND status_code IN (400, 401, 403, 404, 429)) OR category IN ('auth', 'config')
       THEN 'InvalidRequest' ELSE 'InternalError' END AS code,
  NOT coalesce(category = 'api' AND status_code BETWEEN 400 AND 499, false) AS retryable FROM c)"""

CLASSIFY_ERRORS = f"""WITH {CLASSIFIED}
SELECT error_id, category, code, retryable FROM k"""

ERROR_SUMMARY = f"""WITH {CLASSIFIED}
SELECT {_utc_day('occurred_at')} AS day, category, code, retryable, count(*) AS errors,
  count(DISTINCT context) AS contexts
FROM k GROUP BY 1, 2, 3, 4"""

RETRYABLE_ERROR_RATE = f"""WITH {CLASSIFIED}
SELECT context, date_trunc('hour', timezone('UTC', occurred_at)) AS hour, count(*) AS errors,
  count(*) FILTER (WHERE retryable) AS retryable_errors,
  count(*) FILTER (WHERE retryable) / count(*) AS retryable_share
FROM k GROUP BY 1, 2"""

ARTIFACT_COUNTS = """SELECT count(*) FILTER (WHERE kind = 'notebooks') AS notebooks,
  count(*) FILTER (WHERE kind = 'sqlScripts') AS sql_scripts,
  count(*) FILTER (WHERE kind = 'datasets') AS datasets,
  count(*) FILTER (WHERE kind = 'linkedServices') AS linked_services,
  count(*) FILTER (WHERE kind IN ('notebooks', 'sqlScripts', 'datasets', 'linkedServices')) AS total
FROM artifacts"""

ARTIFACTS_BY_TYPE = """SELECT id, name, type, properties, etag FROM artifacts WHERE kind = 'datasets'"""

LIST_ARTIFACTS = """SELECT row_number() OVER (ORDER BY name, id) AS position, id, name, etag
FROM artifacts WHERE kind = 'pipelines'"""

SEARCH_ARTIFACTS = """SELECT kind, name, id FROM artifacts
WHERE kind IN ('notebooks', 'sqlScripts', 'datasets', 'linkedServices') AND regexp_matches(name, 'ledger', 'i')"""

DELETE_ARTIFACTS = """SELECT * FROM artifacts a
WHERE NOT EXISTS (SELECT 1 FROM artifact_changes c
                  WHERE c.op = 'delete' AND c.name IS NOT NULL AND c.kind = a.kind AND c.name = a.name)"""

VALIDATE_RUN_RECORDS = """SELECT run_id,
  list_filter([CASE WHEN run_id IS NULL OR run_id = '' THEN 'run_id' END,
               CASE WHEN pipeline_name IS NULL OR pipeline_name = '' THEN 'pipeline_name' END,
               CASE WHEN status IS NULL OR status = '' THEN 'status' END,
               CASE WHEN last_updated IS NULL THEN 'last_updated' END,
               CASE WHEN parameters IS NULL OR parameters = '' THEN 'parameters' END], lambda x: x IS NOT NULL) AS missing,
  len(list_filter([CASE WHEN run_id IS NULL OR run_id = '' THEN 'run_id' END,
               CASE WHEN pipeline_name IS NULL OR pipeline_name = '' THEN 'pipeline_name' END,
               CASE WHEN status IS NULL OR status = '' THEN 'status' END,
               CASE WHEN last_updated IS NULL THEN 'last_updated' END,
               CASE WHEN parameters IS NULL OR parameters = '' THEN 'parameters' END], lambda x: x IS NOT NULL)) = 0
    AS is_valid
FROM pipeline_runs"""

IMPORT_SQL_SCRIPTS = """SELECT name, description, query, 'SqlQuery' AS script_type, 'sql' AS language
FROM script_imports WHERE query IS NOT NULL AND query <> ''
QUALIFY row_number() OVER (PARTITION BY name ORDER BY submitted_at DESC NULLS LAST, query DESC) = 1"""

APPROX_ACTIVE_NAMES_DAILY_EXACT = f"""SELECT {_utc_day('run_start')} AS day, count(DISTINCT run_id) AS runs,
  count(DISTINCT pipeline_name) AS active_names
FROM pipeline_runs WHERE run_start IS NOT NULL GROUP BY 1"""

def _json_string(doc: str, path: str) -> str:
    """A JSON string at ``path`` (NULL for other types and for text that is not JSON)."""
    return (f"CASE WHEN json_valid({doc}) AND json_type({doc}, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string({doc}, '{path}') END")


def _json_text(doc: str, path: str) -> str:
    """The value at ``path`` of a JSON object as text (JSON null and non-objects give NULL)."""
    return (f"CASE WHEN json_valid({doc}) AND json_type({doc}) = 'OBJECT' AND json_type({doc}, '{path}') <> 'NULL' "
            f"THEN json_extract_string({doc}, '{path}') END")


FAILURE_DRILLDOWN = f"""WITH {CURRENT_RUNS},
failed AS (SELECT run_id, pipeline_name, last_updated, message FROM cur
           WHERE status = 'Failed' AND last_updated >= {AS_OF} - INTERVAL 24 HOUR),
fa AS (SELECT DISTINCT pipeline_run_id, activity_run_id, activity_name, activity_type,
         nullif({_json_string('error', '$.errorCode')}, '') AS error_code,
         nullif({_json_string('error', '$.message')}, '') AS act_message
       FROM activity_runs WHERE status = 'Failed')
SELECT f.run_id, f.pipeline_name, f.last_updated, a.activity_run_id, a.activity_name, a.activity_type, a.error_code,
  coalesce(a.act_message, f.message) AS error_message
FROM failed f LEFT JOIN fa a ON a.pipeline_run_id = f.run_id"""

ACTIVITY_ERROR_CODES = f"""WITH f AS (SELECT DISTINCT * FROM activity_runs WHERE status = 'Failed')
SELECT activity_type, nullif({_json_text('error', '$.errorCode')}, '') AS error_code,
  nullif({_json_text('error', '$.failureType')}, '') AS failure_type,
  count(*) AS failures, count(DISTINCT pipeline_name) AS pipelines
FROM f GROUP BY 1, 2, 3"""

ARTIFACTS_BY_FOLDER = f"""SELECT kind, {_json_string('properties', '$.folder.name')} AS folder, count(*) AS artifacts
FROM artifacts GROUP BY 1, 2"""

CALL_GRAPH_CLOSURE = """WITH RECURSIVE
defs AS (SELECT name, properties FROM artifacts
         WHERE kind = 'pipelines' AND json_valid(properties) AND json_type(properties, '$.activities') = 'ARRAY'),
acts AS (SELECT d.name AS src, a.value AS act FROM defs d, json_each(d.properties, '$.activities') a),
edges AS (SELECT DISTINCT src, json_extract_string(act, '$.typeProperties.pipeline.referenceName') AS dst FROM acts
          WHERE json_type(act, '$.type') = 'VARCHAR' AND json_extract_string(act, '$.type') = 'ExecutePipeline'
            AND json_type(act, '$.typeProperties.pipeline.referenceName') = 'VARCHAR'),
reach(src, dst, depth) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT r.src, e.dst, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.dst
  WHERE r.depth < (SELECT count(*) FROM edges))
SELECT src AS pipeline_name, dst AS callee, min(depth) AS depth FROM reach GROUP BY 1, 2"""

REFERENCES = """defs AS (SELECT kind, name, properties FROM artifacts WHERE json_valid(properties)),
acts AS (SELECT d.name, a.value AS act FROM defs d, json_each(d.properties, '$.activities') a
         WHERE d.kind = 'pipelines' AND json_type(d.properties, '$.activities') = 'ARRAY'),
ios AS (SELECT name, act, 'inputs' AS side FROM acts WHERE json_type(act, '$.inputs') = 'ARRAY'
        UNION ALL SELECT name, act, 'outputs' FROM acts WHERE json_type(act, '$.outputs') = 'ARRAY'),
raw_refs AS (
  SELECT 'pipelines' AS kind, io.name, 'datasets' AS ref_kind, e.value AS node, '$.referenceName' AS path
  FROM ios io, json_each(io.act, '$.' || io.side) e
  UNION ALL SELECT 'pipelines', name, 'notebooks', act, '$.typeProperties.notebook.referenceName' FROM acts
  UNION ALL SELECT 'pipelines', name, 'pipelines', act, '$.typeProperties.pipeline.referenceName' FROM acts
  UNION ALL SELECT 'pipelines', name, 'linkedServices', act, '$.linkedServiceName.referenceName' FROM acts
  UNION ALL SELECT kind, name, 'linkedServices', properties::JSON, '$.linkedServiceName.referenceName' FROM defs
    WHERE kind = 'datasets'
  UNION ALL SELECT kind, name, 'integrationRuntimes', properties::JSON, '$.connectVia.referenceName' FROM defs
    WHERE kind = 'linkedServices'),
refs AS (SELECT kind, name, ref_kind, json_extract_string(node, path) AS ref_name, count(*) AS refs
         FROM raw_refs WHERE json_type(node, path) = 'VARCHAR' GROUP BY 1, 2, 3, 4)"""

ARTIFACT_REFERENCES = f"""WITH {REFERENCES}
SELECT kind, name, ref_kind, ref_name, refs FROM refs"""

DANGLING_REFERENCES = f"""WITH {REFERENCES}
SELECT r.kind, r.name, r.ref_kind, r.ref_name,
  (SELECT min(a.name) FROM artifacts a WHERE a.kind = r.ref_kind AND lower(a.name) = lower(r.ref_name)) AS case_match
FROM refs r
WHERE r.ref_kind IN ('pipelines', 'notebooks', 'datasets', 'linkedServices')
  AND NOT EXISTS (SELECT 1 FROM artifacts a WHERE a.kind = r.ref_kind AND a.name = r.ref_name)"""

UNUSED_ARTIFACTS = f"""WITH {REFERENCES}
SELECT kind, name, id FROM artifacts a
WHERE kind IN ('datasets', 'linkedServices', 'notebooks')
  AND NOT EXISTS (SELECT 1 FROM refs r WHERE r.ref_kind = a.kind AND r.ref_name = a.name)"""

GET_ARTIFACT = f"""WITH {REFERENCES}
SELECT id, kind, name, type, etag, {_json_string('properties', '$.description')} AS description,
  {_json_string('properties', '$.folder.name')} AS folder
FROM artifacts a
WHERE EXISTS (SELECT 1 FROM refs r WHERE r.ref_kind = a.kind AND r.ref_name = a.name)"""

LINEAGE = f"""{REFERENCES},
lineage_paths(pipeline_name, ref_kind, ref_name, depth) AS (
  SELECT name, ref_kind, ref_name, 1 FROM refs WHERE kind = 'pipelines'
  UNION
  SELECT l.pipeline_name, r.ref_kind, r.ref_name, l.depth + 1
  FROM lineage_paths l JOIN refs r ON r.kind = l.ref_kind AND r.name = l.ref_name
  WHERE l.depth < (SELECT count(*) FROM refs)),
lineage AS (SELECT pipeline_name, ref_kind, ref_name, min(depth) AS depth FROM lineage_paths GROUP BY 1, 2, 3)"""

ARTIFACT_LINEAGE = f"""WITH RECURSIVE {LINEAGE}
SELECT pipeline_name, ref_kind, ref_name, depth FROM lineage"""

LINKED_SERVICE_IMPACT = f"""WITH RECURSIVE {LINEAGE},
deps AS (SELECT DISTINCT ref_name AS ls, pipeline_name FROM lineage WHERE ref_kind = 'linkedServices'),
failed AS (SELECT DISTINCT pipeline_name, run_id FROM pipeline_runs WHERE status = 'Failed')
SELECT a.name AS linked_service, count(DISTINCT d.pipeline_name) AS pipelines, count(DISTINCT f.run_id) AS failed_runs
FROM (SELECT DISTINCT name FROM artifacts WHERE kind = 'linkedServices') a
LEFT JOIN deps d ON d.ls = a.name LEFT JOIN failed f ON f.pipeline_name = d.pipeline_name
GROUP BY a.name"""

NOTEBOOK_CELL_STATS = """WITH nb AS (SELECT name, properties AS p FROM artifacts WHERE kind = 'notebooks'),
ok AS (SELECT name, p FROM nb WHERE json_valid(p) AND json_type(p, '$.cells') = 'ARRAY'),
cells AS (SELECT o.name, c.value AS cell,
            CASE WHEN json_type(c.value, '$.cell_type') = 'VARCHAR' THEN json_extract_string(c.value, '$.cell_type') END
              AS cell_type
          FROM ok o, json_each(o.p, '$.cells') c),
items AS (SELECT c.name, s.value AS item FROM cells c, json_each(c.cell, '$.source') s
          WHERE c.cell_type = 'code' AND json_type(c.cell, '$.source') = 'ARRAY'),
per_cells AS (SELECT name, count(*) AS cells, count(*) FILTER (WHERE cell_type = 'code') AS code_cells,
                count(*) FILTER (WHERE cell_type = 'markdown') AS markdown_cells FROM cells GROUP BY name),
per_items AS (SELECT name, count(*) AS code_items,
                sum(CASE WHEN json_type(item) = 'VARCHAR' THEN length(json_extract_string(item, '$')) ELSE 0 END)
                  AS code_chars FROM items GROUP BY name)
SELECT nb.name, coalesce(c.cells, 0) AS cells, coalesce(c.code_cells, 0) AS code_cells,
  coalesce(c.markdown_cells, 0) AS markdown_cells, coalesce(i.code_items, 0) AS code_items,
  coalesce(i.code_chars, 0) AS code_chars
FROM nb LEFT JOIN per_cells c ON c.name = nb.name LEFT JOIN per_items i ON i.name = nb.name"""

STREAM_RUN_METRICS = """WITH f AS (
  SELECT * FROM run_updates WHERE status IN ('Succeeded', 'Failed', 'Cancelled')
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1),
d AS (SELECT *, CAST(CAST(timezone('UTC', last_updated) AS DATE) AS TIMESTAMP) AS window_start FROM f)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS total_runs,
  count(*) FILTER (WHERE status = 'Succeeded') AS successful_runs,
  count(*) FILTER (WHERE status = 'Failed') AS failed_runs,
  coalesce(avg(nullif(duration_ms, 0)), 0.0) AS average_duration_ms,
  count(*) FILTER (WHERE status = 'Succeeded') / count(*) * 100.0 AS success_rate
FROM d GROUP BY window_start"""

STREAM_FAILURE_ALERTS = """SELECT run_id, pipeline_name, last_updated AS failed_at, message, seq FROM run_updates
WHERE status = 'Failed' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1"""

STREAM_STUCK_RUNS = f"""WITH s AS ({CURRENT_RUN_STATE})
SELECT run_id, pipeline_name, status, last_updated,
  (epoch_us((SELECT max(last_updated) FROM run_updates)) - epoch_us(last_updated)) / 3600000000.0 AS idle_hours
FROM s WHERE is_active AND last_updated < (SELECT max(last_updated) FROM run_updates) - INTERVAL 6 HOUR"""

def _body_string(path: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN nullif(json_extract_string(body, '{path}'), '') END"


EXTRACT_ERROR_MESSAGES = f"""SELECT error_id,
  CASE WHEN body IS NULL THEN 'Unknown error occurred'
       WHEN NOT json_valid(body) THEN body
       WHEN json_type(body) = 'VARCHAR' THEN json_extract_string(body, '$')
       ELSE coalesce({_body_string('$.message')}, {_body_string('$.error.message')},
                     {_body_string('$.response.data.error.message')}, 'Unknown error occurred') END AS message
FROM api_errors"""

PARSE_JSON_OR_DEFAULT = """SELECT error_id, NOT coalesce(json_valid(body), false) AS is_default,
  CASE WHEN coalesce(json_valid(body), false) THEN
         CASE json_type(body) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
       ELSE 'object' END AS value_type
FROM api_errors"""

ERROR_REPORT = f"""WITH {CLASSIFIED},
j AS (SELECT *, coalesce(message, '') AS m,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN {_body_string('$.error.code')} END AS c,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.error.details') = 'ARRAY'
             THEN list_transform(list_filter(json_extract(body, '$.error.details[*].message'),
                                             lambda x: json_type(x) = 'VARCHAR'),
                                 lambda x: json_extract_string(x, '$')) END AS d
      FROM k)
SELECT error_id,
  CASE category
    WHEN 'api' THEN 'API error: ' || m || coalesce(' (Code: ' || c || ')', '')
                    || CASE WHEN len(coalesce(d, [])) > 0 THEN ' Details: ' || array_to_string(d, ', ') ELSE '' END
                    || coalesce(' (Request ID: ' || request_id || ')', '')
    WHEN 'auth' THEN 'Authentication failed: ' || m
    WHEN 'config' THEN 'Configuration error: ' || m
    WHEN 'network' THEN 'Network error: Unable to connect to the workspace. Please check your workspace URL and network connectivity.'
    WHEN 'timeout' THEN 'Request timeout: The operation took too long to complete. Please try again.'
    ELSE context || ': ' || CASE WHEN m = '' THEN 'Unknown error occurred' ELSE m END END AS long_text,
  'Error in ' || context || ': ' ||
  CASE category
    WHEN 'api' THEN 'API error: ' || m || coalesce(' (Code: ' || c || ')', '')
    WHEN 'auth' THEN 'Authentication error: ' || m
    WHEN 'config' THEN 'Configuration error: ' || m
    ELSE CASE WHEN m = '' THEN 'An error occurred' ELSE m END END AS short_text
FROM j"""


def _missing_key(key: str) -> str:
    path = f"$.{key}"
    return (f"CASE WHEN NOT obj THEN '{key}' WHEN json_type(parameters, '{path}') IS NULL THEN '{key}' "
            f"WHEN json_type(parameters, '{path}') = 'NULL' THEN '{key}' "
            f"WHEN json_type(parameters, '{path}') = 'VARCHAR' AND json_extract_string(parameters, '{path}') = '' "
            f"THEN '{key}' END")


VALIDATE_REQUIRED = f"""WITH {CURRENT_RUNS},
v AS (SELECT run_id, parameters,
        coalesce(CASE WHEN json_valid(parameters) THEN json_type(parameters) = 'OBJECT' END, false) AS obj FROM cur),
m AS (SELECT run_id, list_filter([{_missing_key('windowStart')}, {_missing_key('region')}, {_missing_key('batchSize')}],
                                 lambda x: x IS NOT NULL) AS missing FROM v)
SELECT run_id, missing, len(missing) = 0 AS is_valid,
  CASE WHEN len(missing) > 0 THEN 'Missing required parameters: ' || array_to_string(missing, ', ') END AS reason
FROM m"""

CHANGES = """ch AS (SELECT * FROM artifact_changes QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY change_seq) = 1),
valid AS (SELECT * FROM ch
          WHERE name IS NOT NULL AND name <> ''
            AND kind IN ('pipelines', 'notebooks', 'sqlScripts', 'datasets', 'linkedServices')
            AND (op = 'delete'
                 OR (op = 'upsert' AND coalesce(CASE WHEN json_valid(properties)
                                                     THEN json_type(properties) = 'OBJECT' END, false)))),
defaults AS (SELECT kind, min(regexp_extract(id, '^(.*/)[^/]*$', 1)) AS prefix, min(type) AS dtype
             FROM artifacts GROUP BY kind)"""


def _applied(ops: str) -> str:
    return f"""WITH {CHANGES},
win AS (SELECT * FROM valid WHERE op IN ({ops})
        QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY change_seq DESC) = 1),
applied AS (
  SELECT a.kind, a.name, a.id, a.type, a.properties, a.etag FROM artifacts a
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.kind = a.kind AND w.name = a.name)
  UNION ALL
  SELECT w.kind, w.name, coalesce(a.id, d.prefix || w.name), coalesce(a.type, d.dtype), w.properties, w.etag
  FROM win w LEFT JOIN artifacts a ON a.kind = w.kind AND a.name = w.name LEFT JOIN defaults d ON d.kind = w.kind
  WHERE w.op = 'upsert')"""


APPLY_ARTIFACT_CHANGES = _applied("'upsert', 'delete'") + """
SELECT kind, name, id, type, properties, etag FROM applied"""

UPSERT_ARTIFACTS = _applied("'upsert'") + """
SELECT kind, name, properties, etag FROM applied"""

STREAM_CATALOG_CHANGES = _applied("'upsert', 'delete'") + """
SELECT kind, name, properties, etag FROM applied"""

INGEST_RUN_EXPORTS = "WITH known AS (SELECT * FROM pipeline_runs WHERE status IN ('InProgress', 'Succeeded', " \
    "'Failed', 'Cancelled', 'Queued', 'Cancelling')),\n" + CURRENT_RUNS.replace("FROM pipeline_runs) t", "FROM known) t") + f"""
SELECT run_id, run_group_id, pipeline_name, parameters, run_start, run_end, duration_ms, status, message, last_updated,
  annotations, run_dimension, is_latest, {_utc_day('last_updated')} AS update_date
FROM cur"""

MASK_PARAMETERS = f"""WITH {CURRENT_RUNS}
SELECT run_id,
  CASE WHEN coalesce(CASE WHEN json_valid(parameters) THEN json_type(parameters) = 'OBJECT' END, false)
       THEN map_from_entries(list_transform(json_keys(parameters), lambda k: {{'k': k, 'v':
              CASE WHEN k = 'sourceToken' THEN '[hidden]'
                   WHEN json_type(parameters, '$.' || k) = 'NULL' THEN NULL
                   WHEN json_type(parameters, '$.' || k) = 'VARCHAR' THEN json_extract_string(parameters, '$.' || k)
                   ELSE CAST(json_extract(parameters, '$.' || k) AS VARCHAR) END}}))
  END AS params
FROM cur"""

ACTIVITY_GRAPH = """defs AS (SELECT name, properties FROM artifacts
         WHERE kind = 'pipelines' AND json_valid(properties) AND json_type(properties, '$.activities') = 'ARRAY'),
acts AS (SELECT d.name AS pipeline_name, a.value AS act FROM defs d, json_each(d.properties, '$.activities') a
         WHERE json_type(a.value, '$.name') = 'VARCHAR'),
nodes AS (SELECT pipeline_name, json_extract_string(act, '$.name') AS activity_name,
            min(CASE WHEN json_type(act, '$.type') = 'VARCHAR' THEN json_extract_string(act, '$.type') END)
              AS activity_type
          FROM acts GROUP BY 1, 2),
raw_deps AS (SELECT DISTINCT a.pipeline_name, json_extract_string(a.act, '$.name') AS src,
               json_extract_string(dd.value, '$.activity') AS dst
             FROM acts a, json_each(a.act, '$.dependsOn') dd
             WHERE json_type(a.act, '$.dependsOn') = 'ARRAY' AND json_type(dd.value, '$.activity') = 'VARCHAR'),
edges AS (SELECT d.* FROM raw_deps d
          WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.pipeline_name = d.pipeline_name AND n.activity_name = d.dst)),
reach(pipeline_name, node, other) AS (
  SELECT pipeline_name, src, dst FROM edges
  UNION
  SELECT r.pipeline_name, r.node, e.dst FROM reach r
  JOIN edges e ON e.pipeline_name = r.pipeline_name AND e.src = r.other)"""

DOWNSTREAM_ACTIVITIES = f"""WITH RECURSIVE {ACTIVITY_GRAPH}
SELECT n.pipeline_name, n.activity_name,
  (SELECT count(DISTINCT e.src) FROM edges e WHERE e.pipeline_name = n.pipeline_name AND e.dst = n.activity_name)
    AS direct,
  (SELECT count(DISTINCT r.node) FROM reach r
   WHERE r.pipeline_name = n.pipeline_name AND r.other = n.activity_name AND r.node <> n.activity_name) AS downstream
FROM nodes n"""

DEPENDENCY_CYCLES = f"""WITH RECURSIVE {ACTIVITY_GRAPH},
call_edges AS (SELECT DISTINCT pipeline_name AS src,
                 json_extract_string(act, '$.typeProperties.pipeline.referenceName') AS dst FROM acts
               WHERE json_type(act, '$.type') = 'VARCHAR' AND json_extract_string(act, '$.type') = 'ExecutePipeline'
                 AND json_type(act, '$.typeProperties.pipeline.referenceName') = 'VARCHAR'),
call_reach(src, dst) AS (
  SELECT src, dst FROM call_edges
  UNION
  SELECT r.src, e.dst FROM call_reach r JOIN call_edges e ON e.src = r.dst)
SELECT DISTINCT pipeline_name, 'activities' AS cycle_kind FROM reach WHERE node = other
UNION ALL
SELECT DISTINCT src, 'calls' FROM call_reach WHERE src = dst"""

ACTIVITY_DEPENDENCY_DEPTH = f"""WITH RECURSIVE {ACTIVITY_GRAPH},
blocked AS (SELECT DISTINCT r.pipeline_name, r.node FROM reach r
            WHERE EXISTS (SELECT 1 FROM reach c WHERE c.pipeline_name = r.pipeline_name AND c.node = r.other
                          AND c.other = r.other)
               OR r.node = r.other),
free_edges AS (SELECT e.* FROM edges e
               WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.pipeline_name = e.pipeline_name AND b.node = e.src)),
paths(pipeline_name, node, len) AS (
  SELECT n.pipeline_name, n.activity_name, 0 FROM nodes n
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.pipeline_name = n.pipeline_name AND e.src = n.activity_name)
  UNION
  SELECT e.pipeline_name, e.src, p.len + 1 FROM paths p
  JOIN free_edges e ON e.pipeline_name = p.pipeline_name AND e.dst = p.node)
SELECT n.pipeline_name, n.activity_name, n.activity_type,
  (SELECT count(*) FROM edges e WHERE e.pipeline_name = n.pipeline_name AND e.src = n.activity_name) AS dependencies,
  CASE WHEN EXISTS (SELECT 1 FROM blocked b WHERE b.pipeline_name = n.pipeline_name AND b.node = n.activity_name)
       THEN NULL
       ELSE (SELECT max(len) FROM paths p WHERE p.pipeline_name = n.pipeline_name AND p.node = n.activity_name) END
    AS depth
FROM nodes n"""

def _rec_string(field: str) -> str:
    return f"CASE WHEN json_type(rec, '$.{field}') = 'VARCHAR' THEN json_extract_string(rec, '$.{field}') END"


def _rec_time(field: str) -> str:
    # ISO text with up to seven fractional digits, cut (not rounded) to microseconds
    return (f"CASE WHEN json_type(rec, '$.{field}') = 'VARCHAR' THEN TRY_CAST(regexp_replace("
            f"json_extract_string(rec, '$.{field}'), '([.][0-9]{{6}})[0-9]+', '\\1') AS TIMESTAMPTZ) END")


INGEST_RUN_PAGES = f"""WITH pages AS (
  SELECT page_id, body FROM list_pages
  WHERE entity = 'pipelineRuns' AND json_valid(body) AND json_type(body, '$.value') = 'ARRAY'),
recs AS (SELECT p.page_id, r.value AS rec FROM pages p, json_each(p.body, '$.value') r),
typed AS (
  SELECT {_rec_string('runId')} AS run_id, {_rec_string('runGroupId')} AS run_group_id,
    {_rec_string('pipelineName')} AS pipeline_name, {_rec_time('runStart')} AS run_start,
    {_rec_time('runEnd')} AS run_end,
    CASE WHEN json_type(rec, '$.durationInMs') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(rec, '$.durationInMs') AS BIGINT) END AS duration_ms,
    {_rec_string('status')} AS status, {_rec_string('message')} AS message,
    {_rec_time('lastUpdated')} AS last_updated,
    CASE WHEN json_type(rec, '$.isLatest') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.isLatest') AS BOOLEAN) END
      AS is_latest,
    coalesce(json_type(rec, '$.durationInMs') IN ('NULL', 'BIGINT', 'UBIGINT'), true) AS duration_ok
  FROM recs)
SELECT DISTINCT run_id, run_group_id, pipeline_name, run_start, run_end, duration_ms, status, message, last_updated,
  is_latest
FROM typed
WHERE coalesce(run_id, '') <> '' AND coalesce(pipeline_name, '') <> '' AND coalesce(status, '') <> '' AND duration_ok"""

INGEST_ACTIVITY_EXPORTS = f"""SELECT activity_run_id, pipeline_name, pipeline_run_id, activity_name, activity_type,
  linked_service_name, status, activity_run_start, activity_run_end, duration_ms, input, output, error, extra,
  {_utc_day('activity_run_start')} AS run_date
FROM activity_runs
WHERE status IN ('InProgress', 'Succeeded', 'Failed', 'Cancelled', 'Skipped')
QUALIFY row_number() OVER (PARTITION BY activity_run_id ORDER BY activity_run_end IS NOT NULL DESC,
  activity_run_end DESC NULLS LAST, duration_ms DESC NULLS LAST, status ASC NULLS LAST,
  activity_run_start ASC NULLS LAST, pipeline_run_id ASC NULLS LAST, pipeline_name ASC NULLS LAST,
  activity_name ASC NULLS LAST, activity_type ASC NULLS LAST, linked_service_name ASC NULLS LAST,
  input ASC NULLS LAST, output ASC NULLS LAST, error ASC NULLS LAST, extra ASC NULLS LAST) = 1"""

RUN_CONCURRENCY_PEAK = f"""WITH {CURRENT_RUNS},
r AS (SELECT pipeline_name, run_start AS s, coalesce(run_end, {AS_OF}) AS e FROM cur WHERE run_start IS NOT NULL),
days AS (SELECT pipeline_name, s, e,
           unnest(generate_series(CAST(timezone('UTC', s) AS DATE),
                                  CAST(timezone('UTC', e - INTERVAL 1 MICROSECOND) AS DATE), INTERVAL 1 DAY)) AS g
         FROM r WHERE e > s),
pieces AS (SELECT pipeline_name, CAST(g AS DATE) AS day,
             greatest(s, timezone('UTC', CAST(CAST(g AS DATE) AS TIMESTAMP))) AS ps,
             least(e, timezone('UTC', CAST(CAST(g AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY)) AS pe
           FROM days),
events AS (SELECT pipeline_name, day, ps AS t, 1 AS d FROM pieces
           UNION ALL SELECT pipeline_name, day, pe, -1 FROM pieces),
levels AS (SELECT pipeline_name, day, sum(d) OVER (PARTITION BY pipeline_name, day ORDER BY t, d
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
           FROM events)
SELECT pipeline_name, day, CAST(max(level) AS BIGINT) AS peak FROM levels GROUP BY 1, 2"""

ACTIVITY_RETRY_EFFECT = """WITH a AS (
  SELECT DISTINCT attempt_id, activity_run_id, pipeline_name, activity_name, status,
    coalesce(CASE WHEN json_valid(extra) THEN TRY_CAST(extra ->> '$.retryAttempt' AS BIGINT) END, 0) AS number
  FROM activity_attempts),
f AS (SELECT *, EXISTS (SELECT 1 FROM a b WHERE b.activity_run_id = a.activity_run_id AND b.status = 'Succeeded'
                        AND b.number > a.number) AS recovered
      FROM a WHERE status = 'Failed')
SELECT pipeline_name, activity_name, count(*) AS failed_attempts, count(*) FILTER (WHERE recovered) AS recovered_attempts,
  count(*) FILTER (WHERE recovered) / count(*) * 100 AS recovery_rate
FROM f GROUP BY ALL"""

COPY_VOLUME_BY_DATASET = f"""WITH {UNIQUE_ACTIVITIES},
c AS (SELECT activity_run_start, CASE WHEN json_valid(input) THEN input::JSON END AS i, CASE WHEN json_valid(output) THEN output::JSON END AS o
      FROM acts WHERE activity_type = 'Copy' AND status = 'Succeeded')
SELECT {_utc_day('activity_run_start')} AS day,
  CASE WHEN json_type(i, '$.source.dataset') = 'VARCHAR' THEN i ->> '$.source.dataset' END AS source_dataset,
  CASE WHEN json_type(i, '$.sink.dataset') = 'VARCHAR' THEN i ->> '$.sink.dataset' END AS sink_dataset,
  count(*) AS copies,
  CAST(sum(CASE WHEN json_type(o, '$.rowsCopied') IN ('UBIGINT', 'BIGINT') THEN CAST(o ->> '$.rowsCopied' AS BIGINT) ELSE 0 END) AS BIGINT) AS rows_copied,
  CAST(sum(CASE WHEN json_type(o, '$.dataRead') IN ('UBIGINT', 'BIGINT') THEN CAST(o ->> '$.dataRead' AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes_read
FROM c GROUP BY 1, 2, 3"""

LINKED_SERVICE_INCIDENTS = f"""WITH {UNIQUE_ACTIVITIES},
f AS (SELECT *, activity_run_end - lag(activity_run_end) OVER w > INTERVAL 1 HOUR AS apart FROM acts
      WHERE status = 'Failed' AND linked_service_name IS NOT NULL AND activity_run_end IS NOT NULL
      WINDOW w AS (PARTITION BY linked_service_name ORDER BY activity_run_end, activity_run_id)),
g AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY linked_service_name ORDER BY activity_run_end) AS incident FROM f)
SELECT linked_service_name, min(activity_run_end) AS incident_start, max(activity_run_end) AS incident_end, count(*) AS failures,
  count(DISTINCT pipeline_run_id) AS runs, count(DISTINCT pipeline_name) AS pipelines
FROM g GROUP BY linked_service_name, incident"""

FAILURE_STREAKS_BY_DAY = f"""WITH {CURRENT_RUNS},
r AS (SELECT *, count(*) FILTER (WHERE status <> 'Failed') OVER (PARTITION BY pipeline_name ORDER BY run_start, run_id) AS island
      FROM cur WHERE run_start IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE status = 'Failed') OVER (PARTITION BY pipeline_name, island ORDER BY run_start, run_id) AS streak FROM r)
SELECT pipeline_name, {_utc_day('run_start')} AS day, max(CASE WHEN status = 'Failed' THEN streak ELSE 0 END) AS longest_streak
FROM s GROUP BY 1, 2"""

DEFINITION_CHANGE_IMPACT = f"""WITH {CURRENT_RUNS},
v AS (SELECT DISTINCT version_id, name, saved_at, deleted FROM artifact_versions WHERE kind = 'pipelines'),
m AS (SELECT run_id, status, arg_max(v, (saved_at, version_id)) AS v
      FROM cur JOIN v ON v.name = cur.pipeline_name AND v.saved_at <= cur.run_start GROUP BY run_id, status),
r AS (SELECT v.version_id AS version_id, v.name AS pipeline_name, v.saved_at AS saved_at, count(*) AS total_runs,
        count(*) FILTER (WHERE status = 'Failed') AS failed_runs, count(*) FILTER (WHERE status = 'Succeeded') / count(*) * 100 AS success_rate
      FROM m WHERE NOT v.deleted GROUP BY 1, 2, 3)
SELECT *, lag(success_rate) OVER (PARTITION BY pipeline_name ORDER BY saved_at, version_id) AS previous_success_rate FROM r"""

SHARE_ACTIVITY_HISTORY = """WITH d AS (
  SELECT name, unnest(CAST(properties::JSON -> '$.activities' AS JSON[])) AS a
  FROM artifact_versions WHERE kind = 'pipelines' AND json_valid(properties)),
s AS (SELECT name, a ->> '$.name' AS activity, bool_or((a -> '$.policy.secureInput')::VARCHAR = 'true') AS hide_input,
        bool_or((a -> '$.policy.secureOutput')::VARCHAR = 'true') AS hide_output FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY activity_run_id ORDER BY activity_run_end DESC NULLS LAST, duration_ms DESC NULLS LAST,
        pipeline_run_id NULLS FIRST, pipeline_name NULLS FIRST, activity_name NULLS FIRST, activity_type NULLS FIRST, status NULLS FIRST,
        activity_run_start NULLS FIRST, input NULLS FIRST, output NULLS FIRST) AS rn
      FROM activity_runs)
SELECT activity_run_id, pipeline_run_id, pipeline_name, activity_name, activity_type, status, activity_run_start, activity_run_end, duration_ms,
  CASE WHEN hide_input THEN '[hidden]' ELSE input END AS input, CASE WHEN hide_output THEN '[hidden]' ELSE output END AS output
FROM r LEFT JOIN s ON s.name = pipeline_name AND s.activity = activity_name WHERE rn = 1"""


_BY_QUERY = {
    "run_metrics": RUN_METRICS,
    "run_metrics_by_name": RUN_METRICS_BY_NAME,
    "daily_run_metrics": DAILY_RUN_METRICS,
    "rolling_run_metrics": ROLLING_RUN_METRICS,
    "active_runs": ACTIVE_RUNS,
    "stuck_runs": STUCK_RUNS,
    "recent_failed_runs": RECENT_FAILED_RUNS,
    "latest_runs": LATEST_RUNS,
    "latest_runs_all": LATEST_RUNS_ALL,
    "filter_runs": FILTER_RUNS,
    "runs_in_window": RUNS_IN_WINDOW,
    "order_runs": ORDER_RUNS,
    "page_runs": PAGE_RUNS,
    "query_runs": QUERY_RUNS,
    "get_run": GET_RUN,
    "hourly_run_volume": HOURLY_RUN_VOLUME,
    "duration_percentiles": DURATION_PERCENTILES,
    "duration_anomalies": DURATION_ANOMALIES,
    "sla_breaches": SLA_BREACHES,
    "truncate_messages": TRUNCATE_MESSAGES,
    "failure_streaks": FAILURE_STREAKS,
    "rerun_outcomes": RERUN_OUTCOMES,
    "runs_without_activities": RUNS_WITHOUT_ACTIVITIES,
    "ingest_trigger_exports": INGEST_TRIGGER_EXPORTS,
    "trigger_history": TRIGGER_HISTORY,
    "trigger_run_reconciliation": TRIGGER_RUN_RECONCILIATION,
    "trigger_start_latency": TRIGGER_START_LATENCY,
    "idle_definitions": IDLE_DEFINITIONS,
    "uncataloged_run_names": UNCATALOGED_RUN_NAMES,
    "current_run_state": CURRENT_RUN_STATE,
    "late_updates": LATE_UPDATES,
    "status_regressions": STATUS_REGRESSIONS,
    "status_transitions": STATUS_TRANSITIONS,
    "activity_metrics_by_type": ACTIVITY_METRICS_BY_TYPE,
    "activity_failure_hotspots": ACTIVITY_FAILURE_HOTSPOTS,
    "linked_service_failure_rates": LINKED_SERVICE_FAILURE_RATES,
    "skipped_after_failure": SKIPPED_AFTER_FAILURE,
    "orphan_activity_runs": ORPHAN_ACTIVITY_RUNS,
    "run_activities": RUN_ACTIVITIES,
    "classify_errors": CLASSIFY_ERRORS,
    "error_summary": ERROR_SUMMARY,
    "retryable_error_rate": RETRYABLE_ERROR_RATE,
    "artifact_counts": ARTIFACT_COUNTS,
    "artifacts_by_type": ARTIFACTS_BY_TYPE,
    "list_artifacts": LIST_ARTIFACTS,
    "search_artifacts": SEARCH_ARTIFACTS,
    "delete_artifacts": DELETE_ARTIFACTS,
    "validate_run_records": VALIDATE_RUN_RECORDS,
    "import_sql_scripts": IMPORT_SQL_SCRIPTS,
    "failure_drilldown": FAILURE_DRILLDOWN,
    "activity_error_codes": ACTIVITY_ERROR_CODES,
    "artifacts_by_folder": ARTIFACTS_BY_FOLDER,
    "call_graph_closure": CALL_GRAPH_CLOSURE,
    "artifact_references": ARTIFACT_REFERENCES,
    "dangling_references": DANGLING_REFERENCES,
    "unused_artifacts": UNUSED_ARTIFACTS,
    "get_artifact": GET_ARTIFACT,
    "artifact_lineage": ARTIFACT_LINEAGE,
    "linked_service_impact": LINKED_SERVICE_IMPACT,
    "notebook_cell_stats": NOTEBOOK_CELL_STATS,
    "stream_run_metrics": STREAM_RUN_METRICS,
    "stream_failure_alerts": STREAM_FAILURE_ALERTS,
    "stream_stuck_runs": STREAM_STUCK_RUNS,
    "extract_error_messages": EXTRACT_ERROR_MESSAGES,
    "parse_json_or_default": PARSE_JSON_OR_DEFAULT,
    "error_report": ERROR_REPORT,
    "validate_required": VALIDATE_REQUIRED,
    "apply_artifact_changes": APPLY_ARTIFACT_CHANGES,
    "upsert_artifacts": UPSERT_ARTIFACTS,
    "stream_catalog_changes": STREAM_CATALOG_CHANGES,
    "ingest_run_exports": INGEST_RUN_EXPORTS,
    "mask_parameters": MASK_PARAMETERS,
    "ingest_run_pages": INGEST_RUN_PAGES,
    "ingest_activity_exports": INGEST_ACTIVITY_EXPORTS,
    "run_concurrency_peak": RUN_CONCURRENCY_PEAK,
    "downstream_activities": DOWNSTREAM_ACTIVITIES,
    "dependency_cycles": DEPENDENCY_CYCLES,
    "activity_dependency_depth": ACTIVITY_DEPENDENCY_DEPTH,
    "activity_retry_effect": ACTIVITY_RETRY_EFFECT,
    "copy_volume_by_dataset": COPY_VOLUME_BY_DATASET,
    "linked_service_incidents": LINKED_SERVICE_INCIDENTS,
    "failure_streaks_by_day": FAILURE_STREAKS_BY_DAY,
    "definition_change_impact": DEFINITION_CHANGE_IMPACT,
    "share_activity_history": SHARE_ACTIVITY_HISTORY,
    # stream results equal their batch counterparts on the same table
    "merge_run_updates": None,
    "stream_run_state": None,
    "stream_active_runs": None,
}


def all_sql() -> dict[str, str]:
    """Query name to SQL, for every query whose result SQL states exactly."""
    out = {k: v for k, v in _BY_QUERY.items() if v is not None}
    state_cols = "run_id, pipeline_name, status, run_start, run_end, duration_ms, last_updated, seq, is_active"
    out["merge_run_updates"] = f"SELECT {state_cols} FROM ({CURRENT_RUN_STATE}) s"
    out["stream_run_state"] = f"SELECT run_id, pipeline_name, status, last_updated, seq, is_active FROM ({CURRENT_RUN_STATE}) s"
    out["stream_active_runs"] = (f"SELECT run_id, pipeline_name, status, run_start, last_updated "
                                 f"FROM ({CURRENT_RUN_STATE}) s WHERE is_active")
    return out
