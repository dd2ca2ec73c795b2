"""Landing raw CSV drops and product batches: ingest, typing, quarantine, keys and batch accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.functions.measures import any_needs_repair
from tabcluster.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, SPECIAL_PATTERN
from tabcluster.operators.keys import drop_copies, key_violations, latest_by_key, number_rows
from tabcluster.operators.typing import column_type_counts, trim_cells, type_cells, typed_view
from tabcluster.plans.common import BASE_MODEL, FIXED_RUN_TS, named_model
from tabcluster.plans.duckdb_sql import clean_cte, score_cte
from tabcluster.plans.mart import write_mart
from tabcluster.plans.scoring import publish_predictions, score_mart
from tabcluster.schemas import FEATURES, ID, PRODUCT_ROWS, RAW_CELLS
from tabcluster.sources.csv_io import read_csv_raw, write_csv
from tabcluster.sources.models import ClusterModel
from tabcluster.sources.partitions import (
    BUCKET,
    adopt_buckets,
    append,
    bucket_of,
    create_table,
    new_name,
    replace_buckets,
    replace_partition,
    write_buckets,
)
from tabcluster.sources.storage import new_work_dir
from tabcluster.sources.tables import read_table, table_path

CELLS = [ID, *FEATURES]
ROW_KEY = ["batch_id", "line_no"]
RAW_KEY = ["source_file", "line_no"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_nutrient_cells", [f.name for f in RAW_CELLS])


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nutrient_rows", [f.name for f in PRODUCT_ROWS])


# ---------------------------------------------------------------- raw CSV drops


def ingest(spark: SparkSession, source: DataFrame, destination: str, inputs=()) -> DataFrame:
    """Lands an untyped CSV source as a header CSV copy, replacing ``destination``; returns it read back.

    Id and measure cells lose leading and trailing ASCII spaces and tabs and an empty cell becomes NULL;
    every other character is kept, and nothing is parsed.
    """
    write_csv(trim_cells(source, [c for c in CELLS if c in source.columns]), destination, header=True, inputs=inputs)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in source.schema.fields])
    back = read_csv_raw(spark, destination, text_schema, multi_line=True)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in source.schema.fields])


def ingest_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw product cells landed as a header CSV copy and read back untyped."""
    return ingest(spark, _raw(spark, data_dir), new_work_dir(spark, "landing"), [table_path(data_dir, "raw_nutrient_cells")])


def _trimmed_sql(c: str) -> str:
    return f"nullif(trim({c}, ' \t'), '')"


INGEST_RAW_CSV_SQL = "SELECT source_file, line_no, " + ", ".join(f"{_trimmed_sql(c)} AS {c}" for c in CELLS) + " FROM raw_nutrient_cells"


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: integer, decimal and other cell counts and the type inference would pick."""
    return column_type_counts(_raw(spark, data_dir), CELLS)


def _sql_int(c: str) -> str:
    return f"regexp_full_match({c}, '{INTEGER_PATTERN[1:-2]}')"


def _sql_dec(c: str) -> str:
    special = SPECIAL_PATTERN.replace("^(?i)", "").replace(r"\z", "")
    return (
        f"(NOT {_sql_int(c)} AND (regexp_full_match({c}, '{DECIMAL_PATTERN[1:-2]}') "
        f"OR regexp_full_match(lower({c}), '{special}')))"
    )


INFER_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_sql_int(c)}) AS integer_cells, "
    f"count(*) FILTER (WHERE {_sql_dec(c)}) AS decimal_cells, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_sql_int(c)} AND NOT {_sql_dec(c)}) AS other_cells, "
    f"CASE WHEN count({c}) = 0 THEN 'string' "
    f"WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_sql_int(c)} AND NOT {_sql_dec(c)}) > 0 THEN 'string' "
    f"WHEN count(*) FILTER (WHERE {_sql_dec(c)}) = 0 AND count(*) FILTER (WHERE {_sql_int(c)} AND TRY_CAST({c} AS INTEGER) IS NULL) = 0 THEN 'int' "
    f"WHEN count(*) FILTER (WHERE {_sql_dec(c)}) = 0 AND count(*) FILTER (WHERE {_sql_int(c)} AND TRY_CAST({c} AS BIGINT) IS NULL) = 0 THEN 'bigint' "
    f"ELSE 'double' END AS inferred_type FROM raw_nutrient_cells"
    for c in CELLS
)


def read_with_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cells typed as id BIGINT and five DOUBLE measures, keeping every row and flagging failures."""
    return typed_view(type_cells(_raw(spark, data_dir)), RAW_KEY)


def quarantine_bad_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with an unparseable id or measure, naming the first bad column and its cell as stored.

    They are written beside the clean rows and read back.
    """
    return split_good_bad(type_cells(_raw(spark, data_dir)), new_work_dir(spark, "typed"))[1]


def split_good_bad(typed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes typed good rows and quarantined bad rows (with their reason) side by side; returns both.

    One pass types and writes all rows, in sub-folders by whether they are malformed.

    Rows keep whichever of ``source_file`` and ``line_no`` they carry, so quarantined rows can be traced.
    """
    spark = typed.sparkSession
    keys = [c for c in RAW_KEY if c in typed.columns]
    rows = typed_view(typed, [*keys, "bad_column", "bad_value"])
    rows.write.mode("overwrite").partitionBy("malformed").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    reason = ["bad_column", "bad_value"]
    return written.where("not malformed").drop("malformed", *reason), written.where("malformed").select(*keys, *reason)


def clean_and_score_drop(spark: SparkSession, source: DataFrame, model: ClusterModel, work: str, run_ts: str, inputs=()) -> DataFrame:
    """The whole chain for one CSV drop; each stage writes its output before the next starts.

    Land the raw copy, type it, quarantine bad rows with their reason, write the mart of the good rows,
    score it and export stamped predictions as header CSV. An exception in any stage stops the chain.
    """
    cells = {c: F.btrim(F.col(c), F.lit(" \t\n\x0b\f\r")) for c in CELLS if c in source.columns}
    landed = ingest(spark, source.withColumns(cells), f"{work}/raw", inputs)
    good, _ = split_good_bad(type_cells(landed), f"{work}/typed")
    mart = write_mart(good, f"{work}/mart", inputs)
    return publish_predictions(spark, score_mart(mart, model, run_ts), f"{work}/predictions", inputs, header=True)


def clean_and_score_csv(spark: SparkSession, source_csv: str, model: ClusterModel, destination: str, run_ts: str | None = None) -> DataFrame:
    """The whole chain from a CSV file or folder with a header to stamped predictions under ``destination``.

    ``destination`` receives the stages' folders (raw, typed, mart, predictions); the returned
    DataFrame is the exported predictions read back.
    """
    from tabcluster.operators.results import run_timestamp

    source = read_csv_raw(spark, source_csv).withColumn("source_file", F.col("_metadata.file_path"))
    return clean_and_score_drop(spark, source, model, destination, run_ts or run_timestamp(), inputs=[source_csv])


def run_clean_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands, types, quarantines, cleans, scores and exports a raw CSV drop; returns the exported rows."""
    model = named_model(spark, data_dir, BASE_MODEL)
    inputs = [table_path(data_dir, t) for t in ("raw_nutrient_cells", "cluster_models", "model_centers")]
    return clean_and_score_drop(spark, _raw(spark, data_dir), model, new_work_dir(spark, "drop"), FIXED_RUN_TS, inputs)


def _bad_sql(c: str, is_id: bool) -> str:
    t = _trimmed_sql(c)
    if is_id:
        return f"({t} IS NOT NULL AND (NOT regexp_full_match({t}, '{INTEGER_PATTERN[1:-2]}') OR TRY_CAST({t} AS BIGINT) IS NULL))"
    special = SPECIAL_PATTERN.replace("^(?i)", "").replace(r"\z", "")
    return (
        f"({t} IS NOT NULL AND NOT regexp_full_match({t}, '{DECIMAL_PATTERN[1:-2]}') "
        f"AND NOT regexp_full_match(lower({t}), '{special}'))"
    )


_ANY_BAD = " OR ".join(_bad_sql(c, c == ID) for c in CELLS)


def _parsed_sql(c: str) -> str:
    t = _trimmed_sql(c)
    return (
        f"CASE WHEN lower({t}) IN ('nan', '+nan', '-nan') THEN 'nan'::DOUBLE "
        f"WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE "
        f"WHEN lower({t}) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE ELSE TRY_CAST({t} AS DOUBLE) END"
    )


_GOOD_ROWS = (
    "good AS (SELECT TRY_CAST(" + _trimmed_sql(ID) + " AS BIGINT) AS id, "
    + ", ".join(f"{_parsed_sql(c)} AS {c}" for c in FEATURES)
    + f" FROM raw_nutrient_cells WHERE NOT ({_ANY_BAD}))"
)

RUN_CLEAN_AND_SCORE_SQL = (
    f"WITH {_GOOD_ROWS}, {clean_cte('good')}, {score_cte('km-base-v1')} "
    "SELECT id, prediction, '2025-01-01 00:00:00' AS run_ts FROM scored"
)

READ_WITH_DECLARED_SCHEMA_SQL = (
    "SELECT source_file, line_no, CASE WHEN NOT " + _bad_sql(ID, True) + " THEN TRY_CAST(" + _trimmed_sql(ID) + " AS BIGINT) END AS id, "
    + ", ".join(f"CASE WHEN NOT {_bad_sql(c, False)} THEN {_parsed_sql(c)} END AS {c}" for c in FEATURES)
    + f", ({_ANY_BAD}) AS malformed FROM raw_nutrient_cells"
)

QUARANTINE_BAD_RAW_ROWS_SQL = (
    "SELECT source_file, line_no, CASE "
    + " ".join(f"WHEN {_bad_sql(c, c == ID)} THEN '{c}'" for c in CELLS)
    + " END AS bad_column, CASE "
    + " ".join(f"WHEN {_bad_sql(c, c == ID)} THEN {c}" for c in CELLS)
    + f" END AS bad_value FROM raw_nutrient_cells WHERE {_ANY_BAD}"
)


# ---------------------------------------------------------------- landed product batches


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, repeated lines, NULL ids, rows needing repair, late rows and the loading span."""
    rows = _rows(spark, data_dir)
    week_us = 7 * 24 * 3600 * 1_000_000
    late = (F.unix_micros("loaded_at") - F.unix_micros("observed_at")) > week_us
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("repeated_lines"),
        F.count(F.when(F.col(ID).isNull(), 1)).alias("null_ids"),
        F.count(F.when(any_needs_repair(FEATURES), 1)).alias("rows_to_repair"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


BATCH_QUALITY_REPORT_SQL = (
    "SELECT batch_id, count(*) AS rows, count(*) - count(DISTINCT line_no) AS repeated_lines, "
    "count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NULL OR isnan({c}) OR {c} < 0" for c in FEATURES)
    + ") AS rows_to_repair, count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(observed_at) > 604800000000) AS late_rows, "
    "min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at FROM nutrient_rows GROUP BY batch_id"
)


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch in either source: manifest attempts and latest claim and status against the landed lines."""
    manifest = read_table(spark, data_dir, "load_manifest", ["batch_id", "landed_at", "claimed_rows", "status"])
    claims = manifest.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("landed_at", "status", "claimed_rows")).alias("latest"),
    )
    landed = read_table(spark, data_dir, "nutrient_rows", ["batch_id", "line_no"]).groupBy("batch_id").agg(
        F.count_distinct("line_no").alias("landed_lines"), F.count(F.lit(1)).alias("stored_rows")
    )
    joined = claims.join(landed, "batch_id", "full_outer")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    landed_lines = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("long")
    claimed = F.col("latest.claimed_rows")
    mismatch = (attempts == 0) | (landed_lines == 0) | claimed.isNull() | (claimed != landed_lines)
    return joined.select(
        "batch_id",
        attempts.alias("attempts"),
        F.col("latest.status").alias("status"),
        claimed.alias("claimed_rows"),
        landed_lines.alias("landed_lines"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        mismatch.alias("mismatch"),
    )


MANIFEST_RECONCILIATION_SQL = (
    "WITH m AS (SELECT batch_id, count(*) AS attempts, arg_max(status, landed_at) AS status, "
    "arg_max(claimed_rows, landed_at) AS claimed_rows FROM load_manifest GROUP BY batch_id), "
    "l AS (SELECT batch_id, count(DISTINCT line_no) AS landed_lines, count(*) AS stored_rows FROM nutrient_rows GROUP BY batch_id) "
    "SELECT coalesce(m.batch_id, l.batch_id) AS batch_id, coalesce(m.attempts, 0) AS attempts, m.status, m.claimed_rows, "
    "coalesce(l.landed_lines, 0) AS landed_lines, coalesce(l.stored_rows, 0) AS stored_rows, "
    "(coalesce(m.attempts, 0) = 0 OR coalesce(l.landed_lines, 0) = 0 OR m.claimed_rows IS NULL "
    "OR m.claimed_rows <> coalesce(l.landed_lines, 0)) AS mismatch FROM m FULL OUTER JOIN l ON m.batch_id = l.batch_id"
)


def dedupe_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct landed row; rows equal in (batch_id, line_no) are whole copies."""
    return drop_copies(_rows(spark, data_dir), ROW_KEY)


DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM nutrient_rows"


LATEST_ORDER = ["loaded_at", "batch_id", "line_no"]


def create_source_table(spark: SparkSession, table: str) -> str:
    """The table of each product's latest record, split by a hash of the id, created if absent."""
    return create_table(spark, table, PRODUCT_ROWS, BUCKET)


def merge_latest(batches: DataFrame, table: str) -> None:
    """Merges landed rows into the source table so that each id keeps its latest record.

    The latest record has the greatest loaded_at, then batch_id, then line_no; rows with a NULL id are left out. Only
    the buckets of arriving ids are rewritten, each switched to its new rows when they are complete. What is kept is a
    maximum per id, so merging the same batches again, or in another order, changes nothing.
    """
    spark = batches.sparkSession
    incoming = latest_by_key(batches.select(*PRODUCT_ROWS.names), ID, LATEST_ORDER).withColumn(BUCKET, bucket_of(ID))
    folder, buckets = write_buckets(incoming, "arrived-rows")
    known = spark.table(table).where(F.col(BUCKET).isin(buckets))
    if known.isEmpty():
        adopt_buckets(spark, table, folder, buckets)
    else:
        arrived = spark.read.schema(incoming.schema).parquet(folder)
        replace_buckets(latest_by_key(known.unionByName(arrived), ID, LATEST_ORDER), table, buckets)


def upsert_latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source table after merging all landed batches by id."""
    table = create_source_table(spark, new_name("source_table"))
    merge_latest(_rows(spark, data_dir), table)
    return spark.table(table).drop(BUCKET)


UPSERT_LATEST_BY_ID_SQL = (
    "SELECT * FROM nutrient_rows WHERE id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1"
)


def find_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that are NULL or held by several rows, with row counts and distinct whole rows."""
    return key_violations(read_table(spark, data_dir, "nutrient_rows", [ID, *ROW_KEY]), ID, ROW_KEY)


FIND_KEY_VIOLATIONS_SQL = (
    "WITH d AS (SELECT id, count(*) AS c FROM (SELECT DISTINCT * FROM nutrient_rows) GROUP BY id) "
    "SELECT n.id, count(*) AS row_count, any_value(d.c) AS distinct_rows FROM nutrient_rows n "
    "JOIN d ON n.id IS NOT DISTINCT FROM d.id GROUP BY n.id HAVING n.id IS NULL OR count(*) > 1"
)


def assign_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids after the largest existing one for rows landed without an id, in landing order."""
    rows = read_table(spark, data_dir, "nutrient_rows", [ID, "batch_id", "line_no", "loaded_at"])
    largest = rows.agg(F.max(ID)).first()[0]
    start = (largest or 0) + 1
    missing = rows.where(F.col(ID).isNull()).select("batch_id", "line_no", "loaded_at")
    numbered = number_rows(missing, ["loaded_at", "batch_id", "line_no"], new_work_dir(spark, "new-ids"), start, out=ID)
    new = numbered.select("batch_id", "line_no", ID, F.lit(True).alias("assigned"))
    kept = rows.where(F.col(ID).isNotNull()).select("batch_id", "line_no", ID, F.lit(False).alias("assigned"))
    return kept.unionByName(new)


ASSIGN_MISSING_IDS_SQL = (
    "SELECT batch_id, line_no, id, false AS assigned FROM nutrient_rows WHERE id IS NOT NULL UNION ALL "
    "SELECT batch_id, line_no, (SELECT coalesce(max(id), 0) FROM nutrient_rows) "
    "+ row_number() OVER (ORDER BY loaded_at, batch_id, line_no) AS id, true AS assigned FROM nutrient_rows WHERE id IS NULL"
)

SOURCE_TABLE = T.StructType([T.StructField(ID, T.LongType()), *[T.StructField(c, T.DoubleType()) for c in FEATURES]])


def append_batches(rows: DataFrame, table: str, work_dir: str) -> DataFrame:
    """Appends landed batches to the keyed table in batch order, rejecting violating batches whole.

    A batch is rejected when a row has a NULL id, an id occurs twice in it, or an id is already in the
    table, counting the batches accepted before it. The last rule makes each batch depend on earlier
    decisions, so batches are decided in rounds instead of one by one: in each round, a batch sharing an id
    with an earlier accepted batch is rejected, and a batch that is the earliest still-undecided-or-accepted
    holder of each of its ids is accepted. The earliest undecided batch is always decided, and in practice
    most are decided in the first rounds. Each round is a few aggregates and a join over the (id, batch)
    pairs of undecided batches; no pairs of batches are formed, and the state is written to ``work_dir``
    (a fresh folder) every round to cut lineage. Returns the rejected batches with their reason.
    """
    spark = rows.sparkSession
    held = rows.groupBy("batch_id", ID).agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first_loaded_at"))
    held.write.mode("errorifexists").parquet(f"{work_dir}/held")
    held = spark.read.parquet(f"{work_dir}/held")
    # Batches are applied in the order of their earliest loaded_at, then batch_id.
    stats = held.groupBy("batch_id").agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max(F.col(ID).isNull()).alias("null_ids"),
        F.max(F.col(ID).isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
    )
    order = stats.select("batch_id", F.struct("first_loaded_at", "batch_id").alias("key"))
    existing = spark.table(table).select(ID).where(F.col(ID).isNotNull()).distinct()
    pairs = held.where(F.col(ID).isNotNull()).select("batch_id", ID)
    taken = pairs.join(existing, ID, "left_semi").select("batch_id").distinct().withColumn("taken", F.lit(True))
    first_check = (
        stats.join(taken, "batch_id", "left")
        .select(
            "batch_id",
            F.when(F.col("null_ids"), F.lit("null id"))
            .when(F.col("repeated_ids"), F.lit("id repeated in batch"))
            .when(F.col("taken").isNotNull(), F.lit("id already in table"))
            .alias("reason"),
        )
    )
    first_check.write.mode("errorifexists").parquet(f"{work_dir}/first-check")
    first_check = spark.read.parquet(f"{work_dir}/first-check")
    candidates = first_check.where(F.col("reason").isNull()).select("batch_id")
    # One table of (id, batch, key, state) pairs carries both the undecided batches and the ids accepted so
    # far; it is written once per round.
    state = pairs.join(candidates, "batch_id", "left_semi").join(order, "batch_id").withColumn("state", F.lit("undecided"))
    state.write.mode("errorifexists").parquet(f"{work_dir}/state-0")
    state = spark.read.parquet(f"{work_dir}/state-0")
    decisions = []
    step = 0
    while True:
        step += 1
        undecided = state.where(F.col("state") == "undecided").drop("state")
        accepted_min = state.where(F.col("state") == "accepted").groupBy(ID).agg(F.min("key").alias("acc"))
        live = undecided.groupBy(ID).agg(F.min("key").alias("live")).join(accepted_min, ID, "full_outer")
        live = live.select(ID, "acc", F.least(F.col("live"), F.col("acc")).alias("live"))
        assessed = undecided.join(live, ID).groupBy("batch_id", "key").agg(
            F.max(F.coalesce(F.col("acc") < F.col("key"), F.lit(False))).alias("blocked"),
            F.min(F.col("live") == F.col("key")).alias("clear"),
        )
        status = assessed.select(
            "batch_id", F.when(F.col("blocked"), F.lit("rejected")).when(F.col("clear"), F.lit("accepted")).alias("status")
        ).where(F.col("status").isNotNull())
        status.write.mode("errorifexists").parquet(f"{work_dir}/status-{step}")
        status = spark.read.parquet(f"{work_dir}/status-{step}")
        # The earliest undecided batch is always decided, so no decision means nothing was left undecided.
        if status.limit(1).count() == 0:
            break
        decisions.append(status)
        moved = undecided.join(status, "batch_id", "left").where(
            F.col("status").isNull() | (F.col("status") == "accepted")
        )
        state = state.where(F.col("state") == "accepted").unionByName(
            moved.select(ID, "batch_id", "key", F.coalesce(F.col("status"), F.lit("undecided")).alias("state"))
        )
        state.write.mode("errorifexists").parquet(f"{work_dir}/state-{step}")
        state = spark.read.parquet(f"{work_dir}/state-{step}")
    decided = spark.createDataFrame([], "batch_id string, status string")
    for d in decisions:
        decided = decided.unionByName(d)
    accepted = decided.where(F.col("status") == "accepted").select("batch_id")
    append(rows.join(accepted, "batch_id", "left_semi"), table)
    later = decided.where(F.col("status") == "rejected").select("batch_id", F.lit("id already in table").alias("reason"))
    return first_check.where(F.col("reason").isNotNull()).unionByName(later)


def append_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed source table after appending every landed batch in order, violating batches rejected."""
    work = new_work_dir(spark, "source-table")
    table = create_table(spark, new_name("keyed_source"), SOURCE_TABLE)
    rows = read_table(spark, data_dir, "nutrient_rows", [ID, *FEATURES, "batch_id", "loaded_at"])
    rejected = append_batches(rows, table, f"{work}/rounds")
    rejected.write.mode("errorifexists").parquet(f"{work}/rejected")
    return spark.table(table)


def resume_unscored(
    rows: DataFrame, manifest: str, log: str, model: ClusterModel, run_id: str, run_ts: str, work_dir: str
) -> DataFrame:
    """Cleans and scores the batches the manifest does not show as scored, logs them and marks them scored.

    A batch is unscored when its latest manifest row (by landed_at) is not 'scored' or it has none. The rows of those
    batches are cleaned as one batch (means over them only) and scored. Their predictions join those that the run logged
    at other times; then the manifest gains a 'scored' row per batch. A rerun after a stop between the two steps, with
    the same ``run_ts``, replaces what the stopped attempt logged. With nothing left to score, nothing is written.
    """
    from tabcluster.operators.clean import build_mart
    from tabcluster.plans.logs import LOG_COLUMNS, stamped

    spark = rows.sparkSession
    latest = spark.table(manifest).groupBy("batch_id").agg(
        F.max(F.struct("landed_at", "status", "source_file", "claimed_rows")).alias("l")
    )
    done = latest.where(F.col("l.status") == "scored").select("batch_id")
    rows.join(done, "batch_id", "left_anti").write.mode("errorifexists").parquet(f"{work_dir}/rows")
    todo_rows = spark.read.parquet(f"{work_dir}/rows")
    logged = spark.table(log).where(F.col("run_id") == run_id).select(*LOG_COLUMNS)
    if not todo_rows.isEmpty():
        scored = stamped(score_mart(build_mart(todo_rows), model, run_ts), run_id, run_ts)
        replace_partition(logged.where(F.col("run_ts") != run_ts).unionByName(scored), log, "run_id", run_id)
        marks = todo_rows.select("batch_id").distinct().join(latest, "batch_id", "left").select(
            "batch_id",
            F.col("l.source_file").alias("source_file"),
            F.current_timestamp().alias("landed_at"),
            F.col("l.claimed_rows").alias("claimed_rows"),
            F.lit("scored").alias("status"),
        )
        append(marks, manifest)
    return spark.table(log).where(F.col("run_id") == run_id).select(*LOG_COLUMNS)
