"""Run accounting from the attempt log, run events and run registrations.

Attempts arrive at least once: exact repeats and late re-logs are removed
first (:func:`dedupe_attempts`). Everything else is an aggregation keyed by
``harvest_key`` with partial (map-side) aggregation, so the hot run only
costs its share of one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestkit.functions.text import iso_instant
from harvestkit.operators.ranking import keep_first, rank_in_groups, top_k_per_group
from harvestkit.session import materialize_table

FAILED_OUTCOMES = ("source_error", "sink_error")

# Sink statuses meaning the sink closed the run.
CLOSING_STATUSES = (480, 481)

# Lifecycle codes of a run's status document.
LIFECYCLE_CODES = {"NEW": 0, "RUNNING": 1, "ABORTED": 2, "SUCCEEDED": 3, "FAILED": 4}


def dedupe_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``attempt_id``: exact repeats dropped, earliest ``logged_at`` kept.

    Keyed by ``attempt_id`` (near-unique), so the shuffle is evenly spread.
    Rows equal in ``logged_at`` are ordered by their other columns but the
    payloads, so that jobs which don't return payloads need not read them.
    """
    others = [c for c in attempts.columns if c not in ("attempt_id", "logged_at", "request_body", "response_body")]
    w = Window.partitionBy("attempt_id").orderBy(
        F.col("logged_at").asc(), *[F.col(c).asc_nulls_first() for c in others])
    return attempts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_run_settings(runs: DataFrame) -> DataFrame:
    """One row per run with its latest registration; ``cap`` null means no limit."""
    w = Window.partitionBy("harvest_key").orderBy(
        F.col("requested_at").desc(), F.col("max_entities").desc(), F.col("threads").desc(),
        F.col("throttle_ms").desc(), F.col("endpoint").desc(), F.col("service_key").desc())
    latest = runs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return latest.select(
        "harvest_key", "service_key", "endpoint", "requested_at", "since",
        F.when(F.col("max_entities") >= 1, F.col("max_entities")).cast("long").alias("cap"),
        F.col("since").isNotNull().alias("incremental"), "threads", "throttle_ms")


def run_keys(*frames: DataFrame) -> DataFrame:
    """Distinct non-null ``harvest_key`` values of all ``frames``."""
    keys = None
    for f in frames:
        k = f.select("harvest_key")
        keys = k if keys is None else keys.unionByName(k)
    return keys.where(F.col("harvest_key").isNotNull()).distinct()


def count_outcomes(attempts: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Succeeded, failed and skipped attempts per run (attempts deduplicated first).

    Runs registered in ``runs`` but without attempts get zeros.
    """
    counts = dedupe_attempts(attempts).groupBy("harvest_key").agg(
        F.count_if(F.col("outcome") == "succeeded").alias("num_succeeded"),
        F.count_if(F.col("outcome").isin(*FAILED_OUTCOMES)).alias("num_failed"),
        F.count_if(F.col("outcome") == "skipped").alias("num_skipped"))
    if runs is None:
        return counts
    keys = runs.select("harvest_key").where(F.col("harvest_key").isNotNull()).distinct()
    return keys.join(counts, "harvest_key", "full").select(
        "harvest_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("num_succeeded", "num_failed", "num_skipped")])


def derive_lifecycle(runs: DataFrame, events: DataFrame) -> DataFrame:
    """State of each run from its events: FAILED, ABORTED, SUCCEEDED, RUNNING or NEW."""
    flags = events.groupBy("harvest_key").agg(
        *[F.bool_or(F.col("event") == e).alias(e) for e in ("fatal", "closed", "ended", "started")])
    keys = run_keys(runs, events)
    state = (F.when(F.col("fatal"), "FAILED").when(F.col("closed"), "ABORTED")
             .when(F.col("ended"), "SUCCEEDED").when(F.col("started"), "RUNNING")
             .otherwise("NEW"))
    return (keys.join(flags, "harvest_key", "left")
            .select("harvest_key", state.alias("lifecycle"))
            .withColumn("closed", F.col("lifecycle").isin("FAILED", "ABORTED", "SUCCEEDED")))


def reconcile_harvest(settings: DataFrame, reported: DataFrame, outcomes: DataFrame,
                      lifecycle: DataFrame) -> DataFrame:
    """Add expected-but-unseen records of ended or aborted runs to their failures.

    ``expected`` is the reported count less skipped records, capped by the
    run's limit; only a positive gap is added, so an unknown (-1) or too-low
    count never adds failures.
    """
    keys = run_keys(settings, reported, outcomes, lifecycle)
    j = (keys.join(settings.select("harvest_key", "cap"), "harvest_key", "left")
         .join(reported.select("harvest_key", "num_reported"), "harvest_key", "left")
         .join(outcomes, "harvest_key", "left")
         .join(lifecycle.select("harvest_key", "lifecycle"), "harvest_key", "left"))
    rep = F.coalesce(F.col("num_reported"), F.lit(-1))
    succ = F.coalesce(F.col("num_succeeded"), F.lit(0))
    fail = F.coalesce(F.col("num_failed"), F.lit(0))
    skip = F.coalesce(F.col("num_skipped"), F.lit(0))
    net = F.when(rep >= 0, rep - skip)
    expected = F.when(F.col("cap").isNotNull(), F.least(net, F.col("cap"))).otherwise(net)
    delta = expected - succ - fail
    life = F.coalesce(F.col("lifecycle"), F.lit("NEW"))
    adds = life.isin("ABORTED", "SUCCEEDED") & net.isNotNull() & (delta > 0)
    message = (F.when(adds & (life == "ABORTED"),
                      F.format_string("%d records were not harvested", delta))
               .when(adds, F.format_string("%d records were expected (%d) but not found (%d)",
                                           delta, expected, succ + fail)))
    return j.select(
        "harvest_key", rep.cast("long").alias("num_reported"),
        F.col("cap").cast("long").alias("max_entities"), life.alias("lifecycle"),
        succ.cast("long").alias("num_succeeded"),
        F.when(adds, fail + delta).otherwise(fail).cast("long").alias("num_failed"),
        message.alias("message"))


def percent(n: Column, total: Column) -> Column:
    """``n`` of ``total`` as ``12.34%``, or ``?%`` unless ``total`` is positive."""
    return F.when(total > 0, F.format_string("%.2f%%", n.cast("double") * 100.0 / total.cast("double"))) \
        .otherwise(F.lit("?%"))


def harvest_progress(attempts: DataFrame, totals: DataFrame, runs: DataFrame,
                     every: int = 25) -> DataFrame:
    """Checkpoints of each run's progress: at 0, every ``every`` attempts and the last.

    ``totals`` has ``harvest_key, num_reported``. Attempts are numbered by
    ``seq`` then ``attempt_id`` with bucketed running sums (see
    :mod:`harvestkit.operators.ranking`), so a huge run is not one task.
    """
    att = materialize_table(dedupe_attempts(attempts).select("harvest_key", "seq", "attempt_id", "outcome"),
                            "attempts-deduped")
    ranked = rank_in_groups(att, "harvest_key", ["seq", "attempt_id"], sums={
        "succeeded": (F.col("outcome") == "succeeded").cast("int"),
        "failed": F.col("outcome").isin(*FAILED_OUTCOMES).cast("int")})
    last = att.groupBy("harvest_key").agg(F.count(F.lit(1)).alias("_last"))
    points = (ranked.join(last, "harvest_key")
              .where((F.col("n") % every == 0) | (F.col("n") == F.col("_last")))
              .select("harvest_key", F.col("n").cast("long"), F.col("succeeded").cast("long"),
                      F.col("failed").cast("long")))
    zero = run_keys(runs, att).select("harvest_key", F.lit(0).cast("long").alias("n"),
                                      F.lit(0).cast("long").alias("succeeded"),
                                      F.lit(0).cast("long").alias("failed"))
    allp = zero.unionByName(points).join(
        totals.select("harvest_key", F.col("num_reported").alias("total")), "harvest_key", "left")
    return allp.select("harvest_key", "n", "succeeded", "failed",
                       F.col("total").cast("long"), percent(F.col("n"), F.col("total")).alias("percent"))


def limit_entities(attempts: DataFrame, settings: DataFrame) -> DataFrame:
    """Each run's first ``cap`` attempts by ``seq`` (ties by ``attempt_id``), failures included.

    Runs without a cap (below 1) or without a registration keep every
    attempt. The deduplicated attempts are written once as a narrow table,
    which the skew-safe cap reads twice.
    """
    att = materialize_table(dedupe_attempts(attempts).select("attempt_id", "harvest_key", "seq", "outcome"),
                            "attempts-deduped")
    return keep_first(att, "harvest_key", ["seq", "attempt_id"], settings)


def run_messages(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Messages of each run with their time and tie-break id."""
    att = dedupe_attempts(attempts).where(F.col("err_message").isNotNull()).select(
        "harvest_key", "ts", F.col("attempt_id").alias("id"), F.col("err_message").alias("message"))
    ev = (events.where(F.col("message").isNotNull())
          .groupBy("harvest_key", "ts", "event", "message").agg(F.min("event_id").alias("id"))
          .select("harvest_key", "ts", "id", "message"))
    return att.unionByName(ev)


def recent_messages(attempts: DataFrame, events: DataFrame, k: int = 100) -> DataFrame:
    """Each run's newest ``k`` messages, oldest first; runs without messages get ``[]``."""
    msgs = run_messages(attempts, events)
    top = top_k_per_group(msgs, "harvest_key", [F.col("ts").desc(), F.col("id").desc()], k,
                          salt_col="id")
    arrays = top.groupBy("harvest_key").agg(
        F.sort_array(F.collect_list(F.struct("ts", "id", "message"))).alias("_m"))
    keys = run_keys(attempts, events)
    return keys.join(arrays, "harvest_key", "left").select(
        "harvest_key",
        F.coalesce(F.transform("_m", lambda m: m["message"]),
                   F.array().cast("array<string>")).alias("messages"))


def run_throughput(attempts: DataFrame) -> DataFrame:
    """Attempts, first and last attempt time, duration and rate of each run."""
    agg = dedupe_attempts(attempts).groupBy("harvest_key").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    secs = (F.unix_micros("last_ts") - F.unix_micros("first_ts")).cast("double") / 1e6
    return agg.select("harvest_key", "attempts", "first_ts", "last_ts", secs.alias("seconds"),
                      F.when(secs != 0, F.col("attempts") / secs).alias("per_second"))


def late_attempts(attempts: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Per run, attempts logged more than ``lag_seconds`` after they happened."""
    lag_us = F.unix_micros("logged_at") - F.unix_micros("ts")
    late = dedupe_attempts(attempts).withColumn("_lag", lag_us).where(
        F.col("_lag") > F.lit(lag_seconds * 1_000_000))
    return late.groupBy("harvest_key").agg(
        F.count(F.lit(1)).alias("late"),
        F.max(F.floor(F.col("_lag") / F.lit(1_000_000))).cast("long").alias("max_lag_seconds"))


def failures_by_service(attempts: DataFrame, settings: DataFrame) -> DataFrame:
    """Failures per (service, error stage) with the service's attempt count and rate."""
    att = (dedupe_attempts(attempts)
           .join(settings.select("harvest_key", "service_key"), "harvest_key", "left")
           .withColumn("service_key", F.coalesce("service_key", F.lit("unknown"))))
    totals = att.groupBy("service_key").agg(F.count(F.lit(1)).alias("attempts"))
    fails = (att.where(F.col("outcome").isin(*FAILED_OUTCOMES))
             .withColumn("err_stage", F.coalesce("err_stage", F.lit("none")))
             .groupBy("service_key", "err_stage").agg(F.count(F.lit(1)).alias("failures")))
    return fails.join(totals, "service_key").select(
        "service_key", "err_stage", "failures", "attempts",
        (F.col("failures") / F.col("attempts")).alias("rate"))


def run_error_kinds(attempts: DataFrame) -> DataFrame:
    """Failures per run and error kind (null is a kind of its own), with one of their messages."""
    failed = dedupe_attempts(attempts).where(F.col("outcome").isin(*FAILED_OUTCOMES))
    return failed.groupBy("harvest_key", "err_kind").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("outcome") == "source_error").alias("source_failures"),
        F.count_if(F.col("outcome") == "sink_error").alias("sink_failures"),
        F.min("err_message").alias("sample_message"))


def error_reports(attempts: DataFrame) -> DataFrame:
    """One text report per failed attempt, with the HTTP exchange when there is one."""
    att = dedupe_attempts(attempts).where(F.col("outcome").isin(*FAILED_OUTCOMES))
    kind = F.when(F.col("outcome") == "source_error", "source").otherwise("sink")

    def line(prefix, c):
        return F.when(c.isNotNull(), F.concat(F.lit(prefix), c.cast("string")))

    http = F.col("http_method").isNotNull()
    lines = [
        F.concat(F.when(kind == "source", F.lit("SOURCE ERROR")).otherwise(F.lit("SINK ERROR")),
                 F.lit(" "), iso_instant(F.col("ts"))),
        line("Source URI: ", F.col("source_uri")),
        line("Sink ID: ", F.col("sink_id")),
        F.when(F.col("err_kind").isNotNull() | F.col("err_message").isNotNull(),
               F.concat_ws(": ", F.col("err_kind"), F.col("err_message"))),
        F.when(http, line("Method: ", F.col("http_method"))),
        F.when(http, line("URI: ", F.col("http_uri"))),
        F.when(http, line("Status: ", F.col("http_status"))),
        F.when(http, line("Request body: ", F.col("request_body"))),
        F.when(http, line("Response body: ", F.col("response_body"))),
    ]
    closes = (F.col("outcome") == "sink_error") & F.col("http_status").isin(*CLOSING_STATUSES)
    return att.select("attempt_id", "harvest_key", kind.alias("kind"),
                      F.coalesce(closes, F.lit(False)).alias("closes_run"),
                      F.concat_ws("\n", *lines).alias("report"))


def open_failures(attempts: DataFrame) -> DataFrame:
    """Records whose newest attempt failed, with the failures in a row since their last success.

    Attempts are ordered by ``ts``, then ``attempt_id``, over all runs;
    skipped ones and those without a ``sink_id`` don't count.
    """
    tried = dedupe_attempts(attempts).where(
        F.col("sink_id").isNotNull() & F.col("outcome").isin("succeeded", *FAILED_OUTCOMES)).select(
        "sink_id", "harvest_key", "source_uri", "err_stage", "err_message", "outcome", F.struct("ts", "attempt_id").alias("at"))
    tried = materialize_table(tried, "attempts-tried")
    stored = tried.where("outcome = 'succeeded'").groupBy("sink_id").agg(F.max("at").alias("success"))
    streak = (tried.where("outcome <> 'succeeded'").join(stored, "sink_id", "left")
              .where("success is null or at > success"))
    last = F.max_by(F.struct("harvest_key", "source_uri", "err_stage", "err_message"), "at")
    return streak.groupBy("sink_id").agg(
        F.count("*").alias("failures"), F.countDistinct("harvest_key").alias("runs"), F.min("at.ts").alias("failing_since"),
        F.max("success.ts").alias("last_success"), last.alias("last")).select(
        "sink_id", "failures", "runs", "failing_since", "last_success", "last.*")


def uncovered_periods(settings: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Periods of each service whose changes no finished run without a cap picked up.

    A run covers its service from ``since`` (from the beginning without it) to
    ``requested_at``. Datasets know no ``since``, newspapers only whole days.
    The row without ``uncovered_to`` tells where the next run must start.
    """
    day = F.timestamp_micros(F.expr("unix_micros(since) - pmod(unix_micros(since), 86400000000)"))
    start = F.when(F.col("service_key") == "newspapers", day).when(F.col("service_key") != "datasets", F.col("since"))
    runs = (settings.where("cap is null").join(lifecycle.where("lifecycle = 'SUCCEEDED'"), "harvest_key", "left_semi")
            .select("service_key", start.alias("start"), F.col("requested_at").alias("end")).where("start is null or start < end"))
    before = Window.partitionBy("service_key").orderBy(F.col("start").asc_nulls_first(), "end")
    covered = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    gaps = runs.withColumn("covered", covered).where("start > covered or (covered is null and start is not null)").select(
        "service_key", F.col("covered").alias("uncovered_from"), F.col("start").alias("uncovered_to"))
    ends = runs.groupBy("service_key").agg(F.max("end").alias("uncovered_from"))
    return settings.select("service_key").distinct().join(ends, "service_key", "left").select(
        "service_key", "uncovered_from", F.lit(None).cast("timestamp").alias("uncovered_to")).unionByName(gaps)


# DuckDB statements over the landed tables (registered as views under their
# names) that state what the accounting jobs return; tests compare with them.
_DEDUPED = """(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY logged_at,
        harvest_key NULLS FIRST, seq NULLS FIRST, ts NULLS FIRST, sink_id NULLS FIRST,
        source_uri NULLS FIRST, outcome NULLS FIRST, err_stage NULLS FIRST, err_kind NULLS FIRST,
        err_message NULLS FIRST, http_method NULLS FIRST, http_uri NULLS FIRST,
        http_status NULLS FIRST, request_body NULLS FIRST, response_body NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM attempts)) WHERE rn = 1)"""

_LATEST = """(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY harvest_key
        ORDER BY requested_at DESC, max_entities DESC, threads DESC) AS rn
    FROM harvest_runs) WHERE rn = 1)"""

DEDUPE_ATTEMPTS_SQL = f"""
SELECT attempt_id, harvest_key, seq, ts, logged_at, sink_id, outcome, http_status
FROM {_DEDUPED} d"""

COUNT_OUTCOMES_SQL = f"""
WITH d AS {_DEDUPED},
keys AS (SELECT harvest_key FROM harvest_runs UNION SELECT harvest_key FROM d)
SELECT k.harvest_key,
       count(*) FILTER (WHERE d.outcome = 'succeeded') AS num_succeeded,
       count(*) FILTER (WHERE d.outcome IN ('source_error', 'sink_error')) AS num_failed,
       count(*) FILTER (WHERE d.outcome = 'skipped') AS num_skipped
FROM keys k LEFT JOIN d ON d.harvest_key = k.harvest_key
WHERE k.harvest_key IS NOT NULL
GROUP BY k.harvest_key"""

DERIVE_LIFECYCLE_SQL = """
WITH keys AS (SELECT harvest_key FROM harvest_runs UNION SELECT harvest_key FROM run_log),
f AS (SELECT harvest_key, bool_or(event = 'fatal') fa, bool_or(event = 'closed') cl,
             bool_or(event = 'ended') en, bool_or(event = 'started') st
      FROM run_log GROUP BY harvest_key),
s AS (SELECT k.harvest_key,
        CASE WHEN f.fa THEN 'FAILED' WHEN f.cl THEN 'ABORTED' WHEN f.en THEN 'SUCCEEDED'
             WHEN f.st THEN 'RUNNING' ELSE 'NEW' END AS lifecycle
      FROM keys k LEFT JOIN f USING (harvest_key) WHERE k.harvest_key IS NOT NULL)
SELECT harvest_key, lifecycle, lifecycle IN ('FAILED', 'ABORTED', 'SUCCEEDED') AS closed FROM s"""

LATEST_RUN_SETTINGS_SQL = f"""
SELECT harvest_key, service_key, endpoint, requested_at, since,
       CASE WHEN max_entities >= 1 THEN max_entities END AS cap,
       since IS NOT NULL AS incremental, threads, throttle_ms
FROM {_LATEST} l"""

RUN_THROUGHPUT_SQL = f"""
SELECT harvest_key, count(*) AS attempts, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
       CASE WHEN max(ts) <> min(ts)
            THEN count(*) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) END AS per_second
FROM {_DEDUPED} d GROUP BY harvest_key"""

LATE_ATTEMPTS_SQL = f"""
SELECT harvest_key, count(*) AS late,
       max(floor((epoch_us(logged_at) - epoch_us(ts)) / 1e6))::BIGINT AS max_lag_seconds
FROM {_DEDUPED} d
WHERE epoch_us(logged_at) - epoch_us(ts) > 3600000000::BIGINT
GROUP BY harvest_key"""

FAILURES_BY_SERVICE_SQL = f"""
WITH d AS (SELECT d.*, coalesce(l.service_key, 'unknown') AS svc
           FROM {_DEDUPED} d LEFT JOIN {_LATEST} l USING (harvest_key)),
t AS (SELECT svc, count(*) AS attempts FROM d GROUP BY svc)
SELECT d.svc AS service_key, coalesce(d.err_stage, 'none') AS err_stage, count(*) AS failures,
       t.attempts, count(*) / t.attempts AS rate
FROM d JOIN t USING (svc)
WHERE d.outcome IN ('source_error', 'sink_error')
GROUP BY d.svc, coalesce(d.err_stage, 'none'), t.attempts"""

LIMIT_ENTITIES_SQL = f"""
WITH d AS {_DEDUPED},
r AS (SELECT d.*, l.max_entities AS cap,
             row_number() OVER (PARTITION BY d.harvest_key ORDER BY d.seq, d.attempt_id) AS n
      FROM d LEFT JOIN {_LATEST} l USING (harvest_key))
SELECT attempt_id, harvest_key, seq, outcome FROM r
WHERE cap IS NULL OR cap < 1 OR n <= cap"""

RECENT_MESSAGES_SQL = f"""
WITH d AS {_DEDUPED},
m AS (SELECT harvest_key, ts, attempt_id AS id, err_message AS message FROM d
      WHERE err_message IS NOT NULL
      UNION ALL
      SELECT harvest_key, ts, min(event_id) AS id, message FROM run_log
      WHERE message IS NOT NULL GROUP BY harvest_key, ts, event, message),
r AS (SELECT *, row_number() OVER (PARTITION BY harvest_key ORDER BY ts DESC, id DESC) AS rk FROM m),
keys AS (SELECT harvest_key FROM attempts UNION SELECT harvest_key FROM run_log),
a AS (SELECT harvest_key, list(message ORDER BY ts, id) AS messages FROM r WHERE rk <= 100
      GROUP BY harvest_key)
SELECT k.harvest_key, coalesce(a.messages, []::VARCHAR[]) AS messages
FROM keys k LEFT JOIN a USING (harvest_key) WHERE k.harvest_key IS NOT NULL"""

# ISO-8601 UTC instant of ts, with the fraction printed like java.time.Instant.
_ISO_TS = """(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ||
  CASE WHEN epoch_us(ts) % 1000000 = 0 THEN ''
       WHEN epoch_us(ts) % 1000 = 0 THEN '.' || lpad(((epoch_us(ts) % 1000000) // 1000)::VARCHAR, 3, '0')
       ELSE '.' || lpad((epoch_us(ts) % 1000000)::VARCHAR, 6, '0') END || 'Z')"""

EXPORT_ERROR_REPORT_SQL = f"""
SELECT attempt_id, harvest_key, CASE WHEN outcome = 'source_error' THEN 'source' ELSE 'sink' END AS kind,
  coalesce(outcome = 'sink_error' AND http_status IN (480, 481), false) AS closes_run,
  concat_ws(chr(10),
    CASE WHEN outcome = 'source_error' THEN 'SOURCE ERROR' ELSE 'SINK ERROR' END || ' ' || {_ISO_TS},
    'Source URI: ' || source_uri, 'Sink ID: ' || sink_id,
    CASE WHEN err_kind IS NOT NULL OR err_message IS NOT NULL THEN concat_ws(': ', err_kind, err_message) END,
    CASE WHEN http_method IS NOT NULL THEN 'Method: ' || http_method END,
    CASE WHEN http_method IS NOT NULL THEN 'URI: ' || http_uri END,
    CASE WHEN http_method IS NOT NULL THEN 'Status: ' || http_status END,
    CASE WHEN http_method IS NOT NULL THEN 'Request body: ' || request_body END,
    CASE WHEN http_method IS NOT NULL THEN 'Response body: ' || response_body END) AS report
FROM {_DEDUPED} d WHERE outcome IN ('source_error', 'sink_error')"""

OPEN_FAILURES_SQL = f"""
WITH d AS (SELECT * FROM {_DEDUPED} d
           WHERE sink_id IS NOT NULL AND outcome IN ('succeeded', 'source_error', 'sink_error')),
r AS (SELECT *, sum((outcome = 'succeeded')::INT) OVER (PARTITION BY sink_id ORDER BY ts DESC, attempt_id DESC) AS later,
             row_number() OVER (PARTITION BY sink_id ORDER BY ts DESC, attempt_id DESC) AS n FROM d),
s AS (SELECT sink_id, max(ts) AS last_success FROM d WHERE outcome = 'succeeded' GROUP BY sink_id),
f AS (SELECT sink_id, count(*) AS failures, count(DISTINCT harvest_key) AS runs, min(ts) AS failing_since
      FROM r WHERE later = 0 GROUP BY sink_id)
SELECT sink_id, failures, runs, failing_since, last_success, r.harvest_key, r.source_uri, r.err_stage, r.err_message
FROM f JOIN r USING (sink_id) LEFT JOIN s USING (sink_id) WHERE r.n = 1"""

# A period is uncovered if it lies between two neighbouring bounds that no run spans.
UNCOVERED_PERIODS_SQL = f"""
WITH r AS (SELECT service_key, requested_at AS b,
                  CASE service_key WHEN 'datasets' THEN NULL
                       WHEN 'newspapers' THEN date_trunc('day', since AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' ELSE since END AS a
           FROM {_LATEST} l JOIN ({DERIVE_LIFECYCLE_SQL}) c USING (harvest_key)
           WHERE c.lifecycle = 'SUCCEEDED' AND max_entities < 1),
runs AS (SELECT * FROM r WHERE a IS NULL OR a < b),
ends AS (SELECT DISTINCT service_key, b AS t FROM runs q
         WHERE NOT EXISTS (SELECT 1 FROM runs x WHERE x.service_key = q.service_key AND x.b > q.b AND (x.a IS NULL OR x.a <= q.b))),
starts AS (SELECT DISTINCT service_key, a AS t FROM runs q WHERE a IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM runs x WHERE x.service_key = q.service_key AND x.b >= q.a AND (x.a IS NULL OR x.a < q.a)))
SELECT service_key, (SELECT max(t) FROM ends e WHERE e.service_key = s.service_key AND e.t < s.t) AS uncovered_from,
       s.t AS uncovered_to FROM starts s
UNION ALL
SELECT service_key, (SELECT max(t) FROM ends e WHERE e.service_key = k.service_key), NULL
FROM (SELECT DISTINCT service_key FROM {_LATEST} l) k"""
