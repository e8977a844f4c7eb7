"""Job runs: restart chains and the arguments each run was started with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.functions import json as J
from streamflat.session import prepare_session
from streamflat.sources.tables import JOB_RUNS, read_table

def run_restart_chains(spark: SparkSession, base: str) -> DataFrame:
    """Each run's original run, its place in the restart chain, the chain's run
    count and the seconds its finished runs took.

    A run's parent is the run named by previous_run_id when that run exists;
    otherwise the run is a root.  Roots are found by pointer doubling: every
    round each run jumps to its ancestor's ancestor, so a chain of n runs
    resolves in about log2(n) distributed joins.
    """
    prepare_session(spark)
    runs = read_table(spark, base, JOB_RUNS).select(
        "job_run_id", "previous_run_id", "started_on", "completed_on"
    ).dropDuplicates(["job_run_id"])
    ids = runs.select(F.col("job_run_id").alias("_parent"))
    state = runs.join(ids, F.col("previous_run_id") == F.col("_parent"), "left").select(
        "job_run_id",
        F.coalesce(F.col("_parent"), F.col("job_run_id")).alias("anc"),
        F.when(F.col("_parent").isNotNull(), 1).otherwise(0).alias("dist"),
    )
    checkpointable = spark.sparkContext.getCheckpointDir() is not None
    # Every round doubles the distance covered, which stays below the number of runs.
    for _ in range(runs.count().bit_length() + 1):
        hop = state.select(
            F.col("job_run_id").alias("_h_id"), F.col("anc").alias("_h_anc"), F.col("dist").alias("_h_dist")
        )
        nxt = state.join(hop, F.col("anc") == F.col("_h_id"), "left").select(
            "job_run_id",
            F.coalesce(F.col("_h_anc"), F.col("anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("_h_dist"), F.lit(0))).alias("dist"),
        )
        nxt = nxt.checkpoint() if checkpointable else nxt
        moving = nxt.join(hop, F.col("anc") == F.col("_h_id")).where(F.col("_h_dist") > 0)
        state = nxt
        if moving.isEmpty():
            break
    else:
        raise ValueError("some job runs name each other as the run they restarted after")
    seconds = F.when(
        F.col("completed_on").isNotNull(),
        F.floor((F.unix_micros("completed_on") - F.unix_micros("started_on")) / F.lit(1_000_000)),
    )
    runs_with_root = runs.join(state, "job_run_id")
    chains = runs_with_root.groupBy("anc").agg(
        F.count(F.lit(1)).alias("chain_runs"),
        F.coalesce(F.sum(seconds), F.lit(0)).cast("bigint").alias("chain_seconds"),
    )
    return runs_with_root.join(chains, "anc").select(
        "job_run_id",
        F.col("anc").alias("root_run_id"),
        (F.col("dist") + 1).cast("int").alias("position"),
        "chain_runs",
        "chain_seconds",
    )


def runs_by_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every run that names a stream in its arguments: run, stream, start and workers."""
    prepare_session(spark)
    stream = J.string_field(F.try_parse_json(F.col("arguments")), "--STREAM_NAME")
    runs = read_table(spark, base, JOB_RUNS).dropDuplicates(["job_run_id"])
    return runs.select("job_run_id", stream.alias("stream"), "started_on", "number_of_workers").where(F.col("stream").isNotNull())


def run_argument_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each run's stream, batch window and event-type list, with flags for
    lists that route badly: repeats, padding, case variants, or no type."""
    prepare_session(spark)
    runs = read_table(spark, base, JOB_RUNS).dropDuplicates(["job_run_id"])
    args = F.try_parse_json(F.col("arguments"))
    parsed = runs.select(
        "job_run_id",
        J.string_field(args, "--STREAM_NAME").alias("stream_name"),
        J.string_field(args, "--WINDOW_SIZE").alias("window_size"),
        F.split(J.string_field(args, "--EVENT_TYPES"), ",", -1).alias("_items"),
    )
    items = F.coalesce(F.col("_items"), F.array().cast("array<string>"))
    nonempty = F.filter(items, lambda x: x != "")
    folded = F.transform(items, lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")))
    return parsed.select(
        "job_run_id",
        "stream_name",
        "window_size",
        F.array_distinct(nonempty).alias("event_types"),
        (F.size(F.array_distinct(items)) < F.size(items)).alias("repeated"),
        F.exists(items, lambda x: x != F.regexp_replace(x, r"^\s+|\s+$", "")).alias("padded"),
        (F.size(F.array_distinct(folded)) < F.size(F.array_distinct(items))).alias("case_variants"),
        (F.size(nonempty) == 0).alias("empty_list"),
    )


# ---------------------------------------------------------------- SQL statements of the same results
# Independent DuckDB statement of run_restart_chains; the tests compare them.

RUN_RESTART_CHAINS_SQL = r"""
WITH RECURSIVE runs AS (SELECT DISTINCT ON (job_run_id) * FROM job_runs),
parent AS (
  SELECT r.job_run_id, p.job_run_id AS parent_id FROM runs r LEFT JOIN runs p ON r.previous_run_id = p.job_run_id
),
walk(job_run_id, root_id, depth) AS (
  SELECT job_run_id, job_run_id, 1 FROM parent WHERE parent_id IS NULL
  UNION ALL
  SELECT c.job_run_id, w.root_id, w.depth + 1 FROM parent c JOIN walk w ON c.parent_id = w.job_run_id
),
chains AS (
  SELECT w.root_id, count(*) AS chain_runs,
    CAST(coalesce(sum(CASE WHEN r.completed_on IS NOT NULL
      THEN (epoch_us(r.completed_on) - epoch_us(r.started_on)) // 1000000 END), 0) AS BIGINT) AS chain_seconds
  FROM walk w JOIN runs r USING (job_run_id) GROUP BY w.root_id
)
SELECT w.job_run_id, w.root_id AS root_run_id, CAST(w.depth AS INTEGER) AS position, c.chain_runs, c.chain_seconds
FROM walk w JOIN chains c USING (root_id)
"""

RUN_ARGUMENT_AUDIT_SQL = r"""
WITH r AS (
  SELECT job_run_id,
    CASE WHEN json_type(arguments, '$."--STREAM_NAME"') = 'VARCHAR' THEN json_extract_string(arguments, '$."--STREAM_NAME"') END AS stream_name,
    CASE WHEN json_type(arguments, '$."--WINDOW_SIZE"') = 'VARCHAR' THEN json_extract_string(arguments, '$."--WINDOW_SIZE"') END AS window_size,
    coalesce(CASE WHEN json_type(arguments, '$."--EVENT_TYPES"') = 'VARCHAR'
      THEN string_split(json_extract_string(arguments, '$."--EVENT_TYPES"'), ',') END, []::VARCHAR[]) AS items
  FROM job_runs
)
SELECT job_run_id, stream_name, window_size,
  list_filter(items, lambda x, i: x <> '' AND list_position(items, x) = i) AS event_types,
  len(list_distinct(items)) < len(items) AS repeated,
  coalesce(list_bool_or(list_transform(items, lambda x: x <> regexp_replace(x, '^\s+|\s+$', '', 'g'))), false) AS padded,
  len(list_distinct(list_transform(items, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))))) < len(list_distinct(items)) AS case_variants,
  len(list_filter(items, lambda x: x <> '')) = 0 AS empty_list
FROM r
"""
