"""Load-test analysis: the producers' ramp logs joined with the stream's metrics.

Each producer host writes one log file per ramp: a start line, the ramp
settings, then one block per load step:

    Status: SUCCESS
    Args: <stream> <region> <seconds> <records per second>
    Start Time: Sun Mar  8 09:28:51 UTC 2026
    End Time: Sun Mar  8 09:59:07 UTC 2026

A ramp is a stream and the file's start time; step k is the k-th block of
each host's file, and its offered rate is the sum of its hosts' rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.functions import json as J
from streamflat.operators.asof import with_last_earlier
from streamflat.operators.intervals import interval_join
from streamflat.plans import metrics as M
from streamflat.plans.job_runs import runs_by_stream
from streamflat.session import prepare_session
from streamflat.sources.tables import PRODUCER_LOGS, STREAM_PROGRESS_REPORTS, read_table

# One step block: four consecutive lines, the last one optional.
STEP_BLOCK = r"(?m)^Status: [^\n]*\nArgs: [^\n]*\nStart Time: [^\n]*(?:\nEnd Time: [^\n]*)?"
RAMP_START = r"(?m)^Benchmark started at (.*?):?[ \t]*$"
ARGS = r"(?m)^Args:\s+(\S+)\s+(\S+)\s+(\d+)\s+(\d+)"

# Health rule for a step: consumer lag never above one minute.
MAX_HEALTHY_LAG_MS = 60_000


def shell_date(text: Column) -> Column:
    """Timestamp of a C-locale shell date ('Sun Mar  8 09:28:51 UTC 2026').

    Runs of spaces count as one, the weekday is ignored and the zone is UTC.
    """
    t = F.regexp_replace(F.trim(text), r"\s+", " ")
    t = F.regexp_replace(t, r"^[A-Za-z]{3} ", "")
    t = F.regexp_replace(t, r" UTC ", " ")
    return F.try_to_timestamp(t, F.lit("MMM d HH:mm:ss yyyy"))


def parse_blocks(logs: DataFrame) -> DataFrame:
    """One row per step block of every log file, with its 0-based block index
    and the file's ramp start time."""
    text = F.regexp_replace(F.col("content"), "\r\n", "\n")
    files = logs.select(
        "log_id", "host", text.alias("_text")
    ).select(
        "log_id", "host",
        shell_date(F.regexp_extract(F.col("_text"), RAMP_START, 1)).alias("started"),
        F.regexp_extract_all(F.col("_text"), F.lit(STEP_BLOCK), 0).alias("_blocks"),
    )
    blocks = files.select("log_id", "host", "started", F.posexplode("_blocks").alias("step", "_block"))
    b = F.col("_block")
    end_text = F.regexp_extract(b, r"(?m)^End Time: (.*)$", 1)
    return blocks.select(
        "log_id", "host", "started", F.col("step").cast("int").alias("step"),
        F.regexp_extract(b, r"(?m)^Status: (\S*)", 1).alias("status"),
        F.regexp_extract(b, ARGS, 1).alias("stream"),
        F.regexp_extract(b, ARGS, 2).alias("region"),
        F.regexp_extract(b, ARGS, 3).try_cast("int").alias("seconds"),
        F.regexp_extract(b, ARGS, 4).try_cast("int").alias("rate"),
        shell_date(F.regexp_extract(b, r"(?m)^Start Time: (.*)$", 1)).alias("start_ts"),
        F.when(end_text != "", shell_date(end_text)).alias("end_ts"),
    ).where(F.col("stream") != "")


def ledger_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Step blocks with files collected twice counted once (same host, stream and start)."""
    prepare_session(spark)
    blocks = parse_blocks(read_table(spark, base, PRODUCER_LOGS))
    return blocks.drop("log_id").dropDuplicates(["host", "stream", "start_ts"])


def run_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The load steps of every producer: host, status, stream, region, duration,
    rate, start and end (null when the host stopped inside the step)."""
    return ledger_blocks(spark, base).select(
        "host", "status", "stream", "region", "seconds", "rate", "start_ts", "end_ts"
    )


def micro_batches(reports: DataFrame) -> DataFrame:
    """One row per micro-batch that a streaming query reported: its last report's start,
    input rows, trigger time, speed and rows of state.  What the report lacks is null."""
    doc = F.col("doc")
    parsed = J.parsed_once(reports, ["report_id", "app_id", "stream_name"], {"doc": J.parse_document(F.col("report"))})
    state = F.transform(J.field(doc, "stateOperators").try_cast("array<variant>"), lambda o: F.try_variant_get(o, "$.numRowsTotal", "bigint"))
    fields = parsed.select(
        "report_id", "app_id", "stream_name", J.integer_field(doc, "batchId").alias("batch_id"),
        J.string_field(doc, "timestamp").try_cast("timestamp").alias("batch_start"),
        J.integer_field(doc, "numInputRows").alias("num_input_rows"),
        J.integer_field(doc, "durationMs", "triggerExecution").alias("trigger_ms"),
        J.number_field(doc, "processedRowsPerSecond", target="double").alias("processed_rows_per_second"),
        F.when(F.size(state) > 0, F.aggregate(F.filter(state, lambda n: n.isNotNull()), F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("state_rows"),
    ).where(F.col("batch_id").isNotNull() & F.col("batch_start").isNotNull())
    keys, values = ["app_id", "stream_name", "batch_id"], ["num_input_rows", "trigger_ms", "processed_rows_per_second", "state_rows"]
    last = fields.groupBy(*keys).agg(F.max(F.struct("batch_start", "report_id", *values)).alias("r"))
    return last.select(*keys, "r.batch_start", *[f"r.{name}" for name in values])


def event_log_batch_durations(spark: SparkSession, base: str) -> DataFrame:
    """Every micro-batch with its trigger time, speed and state size, beside the rate
    that all producers together offered to its stream when it started."""
    steps = run_ledger(spark, base).where(F.col("end_ts").isNotNull()).select(F.col("stream").alias("_stream"), "rate", "start_ts", "end_ts")
    batches = micro_batches(read_table(spark, base, STREAM_PROGRESS_REPORTS))
    starts = batches.select("stream_name", "batch_start").distinct()
    offered = (interval_join(starts, steps, "stream_name", "_stream", "batch_start", "start_ts", "end_ts")
               .groupBy("stream_name", "batch_start").agg(F.sum("rate").cast("bigint").alias("offered_rate")))
    return batches.join(offered, ["stream_name", "batch_start"], "left").select(
        "app_id", "stream_name", "batch_id", "batch_start", "num_input_rows", "trigger_ms", "processed_rows_per_second", "state_rows", "offered_rate")


def ramp_steps(blocks: DataFrame) -> DataFrame:
    """One row per ramp step: offered rate (sum over hosts), interval from the
    earliest start to the latest end, and whether every host finished it."""
    return blocks.groupBy("stream", "started", "step").agg(
        F.sum("rate").cast("bigint").alias("offered_rate"),
        F.min("start_ts").alias("interval_start"),
        F.max("end_ts").alias("interval_end"),
        F.count(F.lit(1)).alias("hosts"),
        F.bool_and((F.col("status") == "SUCCESS") & F.col("end_ts").isNotNull()).alias("all_succeeded"),
        F.count(F.when(F.col("status") != "SUCCESS", 1)).alias("failed_blocks"),
        F.count(F.when(F.col("end_ts").isNull(), 1)).alias("unfinished_blocks"),
    )


def stream_samples(spark: SparkSession, base: str, metric_name: str) -> DataFrame:
    """Distinct non-null samples of one stream series: stream, ts, value."""
    points = M.samples(spark, base)
    return (
        points.where((F.col("namespace") == "stream") & (F.col("metric_name") == metric_name) & F.col("value").isNotNull())
        .select(M.dimension(M.STREAM_KEY).alias("sample_stream"), "ts", "value")
        .distinct()
    )


def step_lag(spark: SparkSession, base: str, steps: DataFrame) -> DataFrame:
    """Consumer-lag samples falling in each step's interval."""
    lag = stream_samples(spark, base, M.ITERATOR_AGE)
    bounded = steps.where(F.col("interval_end").isNotNull())
    return interval_join(lag, bounded, "sample_stream", "stream", "ts", "interval_start", "interval_end")


def sustained_rate(spark: SparkSession, base: str, max_lag_ms: int = MAX_HEALTHY_LAG_MS) -> DataFrame:
    """Per ramp, the highest offered rate sustained before the first unhealthy
    step, and the rate of that step.

    A step is healthy when every host block succeeded with an end time and the
    stream's lag samples in its interval exist and all stay within `max_lag_ms`.
    """
    steps = ramp_steps(ledger_blocks(spark, base))
    lag = step_lag(spark, base, steps).groupBy("stream", "started", "step").agg(
        F.max("value").alias("max_lag"), F.count(F.lit(1)).alias("lag_samples")
    )
    assessed = steps.join(lag, ["stream", "started", "step"], "left").withColumn(
        "healthy",
        F.col("all_succeeded") & F.coalesce(F.col("lag_samples") > 0, F.lit(False)) & (F.coalesce(F.col("max_lag"), F.lit(0.0)) <= max_lag_ms),
    )
    return ramp_outcome(assessed)


def sustained_rate_by_workers(spark: SparkSession, base: str) -> DataFrame:
    """Cluster sizes compared by the rates they sustain, in all and per worker.

    A ramp tested the run of its stream that started last before it, or with it;
    ramps without such a run are left out.  Ramps that sustained no rate count as
    failed and don't lower the mean.
    """
    ramps = sustained_rate(spark, base).select(
        "stream", F.unix_micros("started").alias("at"), F.struct(F.lit(1).alias("kind"), F.lit("").alias("id")).alias("tie"),
        "sustained_rate", F.lit(None).cast("struct<workers:int>").alias("run"))
    runs = runs_by_stream(spark, base).select(
        "stream", F.unix_micros("started_on").alias("at"), F.struct(F.lit(0).alias("kind"), F.col("job_run_id").alias("id")).alias("tie"),
        F.lit(None).cast("bigint").alias("sustained_rate"), F.struct(F.col("number_of_workers").cast("int").alias("workers")).alias("run"))
    month = 30 * 24 * 3600 * 1_000_000
    tested = with_last_earlier(ramps.unionByName(runs), "stream", "at", "tie", ["run"], month).where("tie.kind = 1 AND last_run IS NOT NULL")
    sizes = tested.groupBy(F.col("last_run.workers").alias("workers")).agg(
        F.count(F.lit(1)).alias("ramps"), F.count_if(F.col("sustained_rate").isNull()).alias("failed_ramps"),
        F.max("sustained_rate").alias("best_rate"), F.avg("sustained_rate").alias("mean_rate"))
    return sizes.withColumn("rate_per_worker", F.when(F.col("workers") != 0, F.col("mean_rate") / F.col("workers")))


def ramp_outcome(assessed: DataFrame) -> DataFrame:
    """Reduce assessed steps to one row per ramp: step count, the rate of the last
    healthy step before the first unhealthy one, and the first unhealthy rate."""
    per_ramp = assessed.groupBy("stream", "started").agg(
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.min(F.when(~F.col("healthy"), F.col("step"))).alias("_first_bad"),
        F.max("step").alias("_last"),
    ).withColumn(
        "_sustained_step",
        F.when(F.col("_first_bad").isNull(), F.col("_last")).otherwise(F.col("_first_bad") - 1),
    )
    rates = assessed.select("stream", "started", "step", "offered_rate")
    sustained = rates.select(
        "stream", "started", F.col("step").alias("_sustained_step"), F.col("offered_rate").alias("sustained_rate")
    )
    unhealthy = rates.select(
        "stream", "started", F.col("step").alias("_first_bad"), F.col("offered_rate").alias("first_unhealthy_rate")
    )
    return (
        per_ramp.join(sustained, ["stream", "started", "_sustained_step"], "left")
        .join(unhealthy, ["stream", "started", "_first_bad"], "left")
        .select(
            "stream", "started", "steps",
            F.col("sustained_rate").cast("bigint").alias("sustained_rate"),
            F.col("first_unhealthy_rate").cast("bigint").alias("first_unhealthy_rate"),
        )
    )


def metrics_by_run_step(spark: SparkSession, base: str) -> DataFrame:
    """Each finished load step with the stream's metrics during it: distinct
    samples, incoming records and the maximum consumer lag."""
    steps = run_ledger(spark, base).where(F.col("end_ts").isNotNull()).select(
        "host", "stream", "start_ts", "end_ts"
    )
    points = M.samples(spark, base).where((F.col("namespace") == "stream") & F.col("value").isNotNull()).select(
        M.dimension(M.STREAM_KEY).alias("sample_stream"), "ts", "metric_name", "value", "dimensions", "unit"
    )
    joined = interval_join(points, steps, "sample_stream", "stream", "ts", "start_ts", "end_ts")
    per_step = joined.groupBy("host", "stream", "start_ts").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(F.when(F.col("metric_name") == "IncomingRecords", F.col("value"))).alias("incoming_records"),
        F.max(F.when(F.col("metric_name") == M.ITERATOR_AGE, F.col("value"))).alias("max_lag_ms"),
    )
    return steps.join(per_step, ["host", "stream", "start_ts"], "left").select(
        "host", "stream", "start_ts",
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        "incoming_records", "max_lag_ms",
    )


def lag_growth_regression(spark: SparkSession, base: str) -> DataFrame:
    """Per stream, the consumer capacity estimated from how fast lag grows.

    In each step, g is the least-squares slope of lag (ms) on seconds since the
    step began (at least 3 sample times).  Across steps, g = a + b * rate is
    fitted; lag stops growing at rate -a / b.
    """
    steps = ramp_steps(ledger_blocks(spark, base))
    lag = step_lag(spark, base, steps)
    x = (F.unix_micros("ts") - F.unix_micros("interval_start")) / F.lit(1e6)
    growth = lag.groupBy("stream", "started", "step", "offered_rate").agg(
        F.regr_slope(F.col("value"), x).alias("g"),
        F.count_distinct("ts").alias("_times"),
    ).where((F.col("_times") >= 3) & F.col("g").isNotNull())
    rate = F.col("offered_rate").cast("double")
    fit = growth.groupBy("stream").agg(
        F.count(F.lit(1)).alias("steps_used"),
        F.count_distinct("offered_rate").alias("_rates"),
        F.regr_intercept(F.col("g"), rate).alias("a"),
        F.regr_slope(F.col("g"), rate).alias("b"),
    ).where(F.col("_rates") >= 2)
    return fit.select(
        "stream", "steps_used", "a", "b",
        F.when(F.col("b") > 0, -F.col("a") / F.col("b")).alias("capacity_estimate"),
    )


def load_test_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole load-test report, one row per ramp step.

    Per step: offered rate, hosts, failed and unfinished blocks, interval,
    records the stream received per second, the maximum consumer lag, the average
    driver heap and CPU load of the stream's own job, its task throughput in that
    interval, whether the step was healthy, and the ramp's
    sustained rate.
    """
    from streamflat.plans.event_log import task_end_rows

    steps = ramp_steps(ledger_blocks(spark, base))
    bounded = steps.where(F.col("interval_end").isNotNull())
    stream_points = M.samples(spark, base).where((F.col("namespace") == "stream") & F.col("value").isNotNull()).select(
        M.dimension(M.STREAM_KEY).alias("sample_stream"), "ts", "metric_name", "value"
    )
    stream_stats = interval_join(stream_points, bounded, "sample_stream", "stream", "ts", "interval_start", "interval_end").groupBy(
        "stream", "started", "step"
    ).agg(
        F.sum(F.when(F.col("metric_name") == "IncomingRecords", F.col("value"))).alias("incoming_records"),
        F.max(F.when(F.col("metric_name") == M.ITERATOR_AGE, F.col("value"))).alias("max_lag_ms"),
        F.count(F.when(F.col("metric_name") == M.ITERATOR_AGE, 1)).alias("lag_samples"),
    )
    # Job figures belong to the stream that the run's arguments name, task figures to
    # the streams that the application reported on.
    runs = runs_by_stream(spark, base).select("job_run_id", F.col("stream").alias("job_stream"))
    job_points = M.samples(spark, base).where((F.col("namespace") == "job") & F.col("value").isNotNull()).select(
        M.dimension(M.JOB_KEY).alias("job_run_id"), "ts", "metric_name", "value"
    ).join(runs, "job_run_id")
    job_stats = interval_join(job_points, bounded, "job_stream", "stream", "ts", "interval_start", "interval_end").groupBy(
        "stream", "started", "step"
    ).agg(
        F.avg(F.when(F.col("metric_name") == "driver.jvm.heap.usage", F.col("value"))).alias("avg_driver_heap"),
        F.avg(F.when(F.col("metric_name") == "driver.system.cpuSystemLoad", F.col("value"))).alias("avg_driver_cpu"),
    )
    apps = read_table(spark, base, STREAM_PROGRESS_REPORTS).select("app_id", F.col("stream_name").alias("job_stream")).distinct()
    tasks = task_end_rows(spark, base).where(F.col("finish_ts").isNotNull()).select(
        "app_id", "finish_ts", "records_read", "records_written"
    ).join(apps, "app_id")
    task_stats = interval_join(tasks, bounded, "job_stream", "stream", "finish_ts", "interval_start", "interval_end").groupBy(
        "stream", "started", "step"
    ).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("records_read").alias("task_records_read"),
        F.sum("records_written").alias("task_records_written"),
    )
    keys = ["stream", "started", "step"]
    seconds = (F.unix_micros("interval_end") - F.unix_micros("interval_start")) / F.lit(1e6)
    report = (
        steps.join(stream_stats, keys, "left").join(job_stats, keys, "left").join(task_stats, keys, "left")
        .withColumn("received_per_second", F.col("incoming_records") / seconds)
        .withColumn(
            "healthy",
            F.col("all_succeeded") & F.coalesce(F.col("lag_samples") > 0, F.lit(False))
            & (F.coalesce(F.col("max_lag_ms"), F.lit(0.0)) <= MAX_HEALTHY_LAG_MS),
        )
    )
    outcome = ramp_outcome(report.select("stream", "started", "step", "offered_rate", "healthy"))
    return report.join(outcome.select("stream", "started", "sustained_rate", "first_unhealthy_rate"), ["stream", "started"], "left").select(
        "stream", "started", "step", "offered_rate", "hosts", "failed_blocks", "unfinished_blocks",
        "interval_start", "interval_end", "incoming_records", "received_per_second", "max_lag_ms",
        "avg_driver_heap", "avg_driver_cpu", "tasks", "task_records_read", "task_records_written",
        "healthy", "sustained_rate", "first_unhealthy_rate",
    )


# ---------------------------------------------------------------- SQL statements of the same results
# Independent DuckDB statements over the log and metric views; the tests compare them.

RUN_LEDGER_SQL = r"""
WITH f AS (SELECT host, replace(content, chr(13) || chr(10), chr(10)) AS txt FROM producer_logs),
b AS (
  SELECT host, unnest(regexp_extract_all(txt,
    '(?m)^Status: [^\n]*\nArgs: [^\n]*\nStart Time: [^\n]*(?:\nEnd Time: [^\n]*)?')) AS blk
  FROM f
),
p AS (
  SELECT host,
    regexp_extract(blk, '(?m)^Status: (\S*)', 1) AS status,
    regexp_extract(blk, '(?m)^Args:\s+(\S+)\s+(\S+)\s+(\d+)\s+(\d+)', 1) AS stream,
    regexp_extract(blk, '(?m)^Args:\s+(\S+)\s+(\S+)\s+(\d+)\s+(\d+)', 2) AS region,
    TRY_CAST(regexp_extract(blk, '(?m)^Args:\s+(\S+)\s+(\S+)\s+(\d+)\s+(\d+)', 3) AS INTEGER) AS seconds,
    TRY_CAST(regexp_extract(blk, '(?m)^Args:\s+(\S+)\s+(\S+)\s+(\d+)\s+(\d+)', 4) AS INTEGER) AS rate,
    try_strptime(regexp_replace(regexp_replace(trim(regexp_extract(blk, '(?m)^Start Time: (.*)$', 1)), '\s+', ' ', 'g'),
      '^[A-Za-z]{3} ', ''), '%b %d %H:%M:%S UTC %Y') AS start_ts,
    try_strptime(regexp_replace(regexp_replace(trim(regexp_extract(blk, '(?m)^End Time: (.*)$', 1)), '\s+', ' ', 'g'),
      '^[A-Za-z]{3} ', ''), '%b %d %H:%M:%S UTC %Y') AS end_ts
  FROM b
)
SELECT DISTINCT ON (host, stream, start_ts) host, status, stream, region, seconds, rate, start_ts, end_ts
FROM p WHERE stream <> ''
"""

_RAMP_STEPS_SQL = r"""
WITH f AS (SELECT host, replace(content, chr(13) || chr(10), chr(10)) AS txt FROM producer_logs),
x AS (
  SELECT host, txt,
    regexp_extract_all(txt, '(?m)^Status: [^\n]*\nArgs: [^\n]*\nStart Time: [^\n]*(?:\nEnd Time: [^\n]*)?') AS blocks,
    try_strptime(regexp_replace(regexp_replace(trim(regexp_extract(txt, '(?m)^Benchmark started at (.*?):?[ \t]*$', 1)),
      '\s+', ' ', 'g'), '^[A-Za-z]{3} ', ''), '%b %d %H:%M:%S UTC %Y') AS started
  FROM f
),
b AS (SELECT host, started, unnest(blocks) AS blk, unnest(range(CAST(len(blocks) AS BIGINT))) AS step FROM x),
p AS (
  SELECT host, started, CAST(step AS INTEGER) AS step,
    regexp_extract(blk, '(?m)^Status: (\S*)', 1) AS status,
    regexp_extract(blk, '(?m)^Args:\s+(\S+)\s+(\S+)\s+(\d+)\s+(\d+)', 1) AS stream,
    TRY_CAST(regexp_extract(blk, '(?m)^Args:\s+(\S+)\s+(\S+)\s+(\d+)\s+(\d+)', 4) AS INTEGER) AS rate,
    try_strptime(regexp_replace(regexp_replace(trim(regexp_extract(blk, '(?m)^Start Time: (.*)$', 1)), '\s+', ' ', 'g'),
      '^[A-Za-z]{3} ', ''), '%b %d %H:%M:%S UTC %Y') AS start_ts,
    try_strptime(regexp_replace(regexp_replace(trim(regexp_extract(blk, '(?m)^End Time: (.*)$', 1)), '\s+', ' ', 'g'),
      '^[A-Za-z]{3} ', ''), '%b %d %H:%M:%S UTC %Y') AS end_ts
  FROM b
),
blocks AS (SELECT DISTINCT ON (host, stream, start_ts) * FROM p WHERE stream <> ''),
steps AS (
  SELECT stream, started, step, CAST(sum(rate) AS BIGINT) AS offered_rate,
    min(start_ts) AS istart, max(end_ts) AS iend,
    bool_and(status = 'SUCCESS' AND end_ts IS NOT NULL) AS all_ok
  FROM blocks GROUP BY ALL
),
lag AS (
  SELECT DISTINCT list_filter(dimensions, lambda d: d.name = 'StreamName')[1].value AS lstream, epoch_us(ts) AS ts_us, value
  FROM metric_points
  WHERE namespace = 'stream' AND metric_name = 'GetRecords.IteratorAgeMilliseconds' AND value IS NOT NULL
),
step_lag AS (
  SELECT s.stream, s.started, s.step, s.offered_rate, s.istart, l.ts_us, l.value
  FROM steps s JOIN lag l ON l.lstream = s.stream
   AND l.ts_us >= epoch_us(s.istart) AND s.iend IS NOT NULL AND l.ts_us < epoch_us(s.iend)
)
"""

SUSTAINED_RATE_SQL = _RAMP_STEPS_SQL + r"""
, assessed AS (
  SELECT s.*, coalesce(s.all_ok AND g.n > 0 AND g.mx <= 60000, false) AS healthy
  FROM steps s LEFT JOIN (
    SELECT stream, started, step, count(*) AS n, max(value) AS mx FROM step_lag GROUP BY ALL
  ) g USING (stream, started, step)
),
ramp AS (
  SELECT stream, started, CAST(count(*) AS INTEGER) AS steps,
    min(step) FILTER (WHERE NOT healthy) AS first_bad, max(step) AS last_step
  FROM assessed GROUP BY ALL
)
SELECT r.stream, r.started, r.steps,
  (SELECT j.offered_rate FROM assessed j WHERE j.stream = r.stream AND j.started = r.started
     AND j.step = coalesce(r.first_bad - 1, r.last_step)) AS sustained_rate,
  (SELECT j.offered_rate FROM assessed j WHERE j.stream = r.stream AND j.started = r.started
     AND j.step = r.first_bad) AS first_unhealthy_rate
FROM ramp r
"""

LAG_GROWTH_REGRESSION_SQL = _RAMP_STEPS_SQL + r"""
, growth AS (
  SELECT stream, started, step, offered_rate,
    regr_slope(value, (ts_us - epoch_us(istart)) / 1e6) AS g, count(DISTINCT ts_us) AS times
  FROM step_lag GROUP BY ALL
),
fit AS (
  SELECT stream, count(*) AS steps_used, count(DISTINCT offered_rate) AS rates,
    regr_intercept(g, CAST(offered_rate AS DOUBLE)) AS a, regr_slope(g, CAST(offered_rate AS DOUBLE)) AS b
  FROM growth WHERE times >= 3 AND g IS NOT NULL GROUP BY stream
)
SELECT stream, steps_used, a, b, CASE WHEN b > 0 THEN -a / b END AS capacity_estimate
FROM fit WHERE rates >= 2
"""

METRICS_BY_RUN_STEP_SQL = RUN_LEDGER_SQL.replace("WITH f AS", "WITH ledger AS (WITH f AS", 1) + r"""
), samples AS (
  SELECT DISTINCT ts, namespace, metric_name, dimensions, value, unit FROM metric_points
  WHERE namespace = 'stream' AND value IS NOT NULL
), s AS (
  SELECT *, list_filter(dimensions, lambda d: d.name = 'StreamName')[1].value AS sstream FROM samples
)
SELECT l.host, l.stream, l.start_ts, count(s.ts) AS samples,
  sum(s.value) FILTER (WHERE s.metric_name = 'IncomingRecords') AS incoming_records,
  max(s.value) FILTER (WHERE s.metric_name = 'GetRecords.IteratorAgeMilliseconds') AS max_lag_ms
FROM ledger l LEFT JOIN s ON s.sstream = l.stream AND epoch_us(s.ts) >= epoch_us(l.start_ts) AND epoch_us(s.ts) < epoch_us(l.end_ts)
WHERE l.end_ts IS NOT NULL
GROUP BY l.host, l.stream, l.start_ts
"""

SUSTAINED_RATE_BY_WORKERS_SQL = r"""
WITH ramps AS (""" + SUSTAINED_RATE_SQL + r"""),
runs AS (
  SELECT DISTINCT job_run_id, started_on, number_of_workers, json_extract_string(arguments, '$."--STREAM_NAME"') AS stream
  FROM job_runs WHERE json_type(arguments, '$."--STREAM_NAME"') = 'VARCHAR'
),
tested AS (
  SELECT r.sustained_rate, j.number_of_workers AS workers
  FROM ramps r JOIN runs j ON j.stream = r.stream AND j.started_on <= r.started
  QUALIFY row_number() OVER (PARTITION BY r.stream, r.started ORDER BY j.started_on DESC, j.job_run_id DESC) = 1
)
SELECT workers, count(*) AS ramps, count(*) - count(sustained_rate) AS failed_ramps, max(sustained_rate) AS best_rate,
  avg(sustained_rate) AS mean_rate, CASE WHEN workers <> 0 THEN avg(sustained_rate) / workers END AS rate_per_worker
FROM tested GROUP BY workers
"""
