"""The streaming jobs: daily counts, merge ingest, revenue mart, API pages."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import partitions
from farebox.operators import warehouse as wh
from farebox.plans.api import incremental_run, loaded_rides
from farebox.plans.loads import backfill
from farebox.schemas import GREEN, SERVICES, YELLOW, ServiceSpec
from farebox.tables import FileSystem


def trip_stream(spark: SparkSession, folder: str, spec: ServiceSpec) -> DataFrame:
    """Monthly trip files arriving in ``folder``, read with the declared schema."""
    schema = spec.schema.add("source_file", T.StringType())
    return spark.readStream.schema(schema).parquet(folder)


def _run(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    q = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        q.awaitTermination()
    return q


def daily_trip_counts(spark: SparkSession, folder: str, result: str, checkpoint: str,
                      spec: ServiceSpec = YELLOW, once: bool = True) -> DataFrame:
    """Trips per pickup day over every file that arrived; late rows update old days.

    A streaming aggregation without watermark keeps one count per day in
    its state store (bounded by the calendar, not by the rows) and emits
    the full table each batch, which replaces the result table.
    """
    counts = (trip_stream(spark, folder, spec)
              .groupBy(F.to_date(spec.pickup).alias("pickup_date"))
              .agg(F.count(F.lit(1)).alias("trips")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, once)
    return spark.read.parquet(result)


# Below a cumulative table: the files it has taken in. Readers of the table skip the folder.
LOADED_FILES = "_files"
FILE = "_file"


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The files that a cumulative table has taken in, with the load each came by."""
    path = f"{target}/{LOADED_FILES}"
    if FileSystem(spark, path).exists(path):
        return spark.read.schema("file string, load_id string").parquet(path)
    return spark.createDataFrame([], "file string, load_id string")


def merge_ingest(spark: SparkSession, folder: str, target: str, checkpoint: str,
                 service: str = "yellow", once: bool = True) -> DataFrame:
    """Insert-only merge of every newly arrived monthly file into ``target``.

    Each batch keeps rows whose fingerprint first occurs in their own file
    (the earliest month wins when files arrive together) and that the
    target lacks. The table itself lists the files it has taken in, so a lost
    or new checkpoint neither loses nor repeats rows. A load is named after
    its files: one repeated after a stop replaces its own rows.
    """
    spec = SERVICES[service]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        known = loaded_files(spark, target).select("file")
        arrived = batch.select(F.col(FILE).alias("file")).distinct().join(known, "file", "left_anti")
        load = arrived.agg(F.count("file"), F.bit_xor(F.xxhash64("file")), F.min("file")).first()
        if not load[0]:
            return
        load_id = f"files-{hashlib.md5(repr(tuple(load)).encode()).hexdigest()}"
        rows = batch.join(arrived.withColumnRenamed("file", FILE), FILE, "left_semi").drop(FILE)
        backfill(spark, rows, service, target, load_id=load_id)
        arrived.select("file", F.lit(load_id).alias("load_id")).write.mode("append").parquet(f"{target}/{LOADED_FILES}")

    stream = trip_stream(spark, folder, spec).withColumn(FILE, F.col("_metadata.file_path"))
    _run(stream.writeStream.foreachBatch(merge_batch), checkpoint, once)
    return spark.read.parquet(target).select("unique_row_id", "filename", *spec.names)


def _part(service: str, ts: str) -> F.Column:
    return F.concat(F.lit(service + "_"), F.date_format(ts, "yyyy-MM"))


def monthly_zone_revenue(spark: SparkSession, green_folder: str, yellow_folder: str,
                         zones: DataFrame, state: str, mart: str, checkpoint: str,
                         once: bool = True) -> DataFrame:
    """Keep the revenue mart current while green and yellow files arrive.

    The staging dedupe must hold across files, so the cleaned, deduplicated
    trips are kept as a table partitioned by service and pickup month. A
    batch merges its rows into the months it touches (grouped ``min``, so
    replays change nothing), then recomputes the mart rows of exactly
    those months; both rewrites replace whole partitions.
    """
    specs = {"green": GREEN, "yellow": YELLOW}
    streams = [trip_stream(spark, f, s).withColumn("_service", F.lit(name))
               for name, f, s in (("green", green_folder, GREEN), ("yellow", yellow_folder, YELLOW))]
    both = streams[0].unionByName(streams[1], allowMissingColumns=True)
    dim = wh.dim_zones(zones)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_and_publish(batch)
        finally:
            batch.unpersist()

    def merge_and_publish(batch: DataFrame) -> None:
        touched = []
        for name, spec in specs.items():
            rows, order = wh.staging_input(
                batch.filter(F.col("_service") == name).select(*spec.names), spec)
            rows = rows.withColumn("_part", _part(name, "pickup_datetime"))
            parts = [r[0] for r in rows.select("_part").distinct().collect()]
            if not parts:
                continue
            path = f"{state}/{name}"
            stored = _state_rows(spark, path, parts, spec)
            merged = wh.dedupe_staging(rows.unionByName(stored), order)
            partitions.replace_partitions(merged, path, "_part")
            touched += parts
        if not touched:
            return
        staged = {name: wh.project_staging(
            _state_rows(spark, f"{state}/{name}", touched, spec).drop("_part"))
            for name, spec in specs.items()}
        fact = wh.fact_trips(staged["green"], staged["yellow"], dim)
        rows = wh.monthly_zone_revenue(fact).withColumn(
            "_part", F.concat(F.col("service_type"), F.lit("_"),
                              F.date_format("revenue_month", "yyyy-MM")))
        partitions.replace_partitions(rows, mart, "_part", only=touched)

    _run(both.writeStream.foreachBatch(process), checkpoint, once)
    return partitions.read(spark, mart).drop("_part")


def _state_rows(spark: SparkSession, path: str, parts: list[str], spec: ServiceSpec) -> DataFrame:
    """Stored deduplicated rows of the given partitions (empty before the first)."""
    if partitions.table_exists(spark, path):
        return partitions.read(spark, path).filter(F.col("_part").isin(parts))
    empty, _ = wh.staging_input(spark.createDataFrame([], spec.schema), spec)
    return empty.withColumn("_part", F.lit(None).cast("string"))


def page_replay(spark: SparkSession, landing: str, dest: str, checkpoint: str,
                schema: T.StructType, normalize: Callable[[DataFrame], DataFrame],
                initial: str, once: bool = True) -> DataFrame:
    """Incremental API load run once per arriving page, cursor kept between runs.

    Pages land as folders ``page=<n>``. Each micro-batch holds one or more
    whole pages and is one incremental run, which goes on from the cursor that
    the runs before it left in ``dest``. A batch repeated after a stop, or
    read again by a new checkpoint, adds nothing twice.
    """
    stream = spark.readStream.schema(schema).option("basePath", landing).json(landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        incremental_run(normalize(batch, keep=("page",)), dest, initial, page_col="page")

    _run(stream.writeStream.foreachBatch(process), checkpoint, once)
    return loaded_rides(spark, dest)
