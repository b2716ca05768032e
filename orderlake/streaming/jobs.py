"""Streaming forms of the bronze, silver and KPI builds and of the current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.functions.columns import date_parts, null_safe_key
from orderlake.operators import gold, silver
from orderlake.operators.bronze import bronze_orders
from orderlake.plans import current_orders
from orderlake.schemas import MONTH_PARTITIONED, RAW_SCHEMAS, SILVER_SCHEMAS
from orderlake.sources.layers import read_or_empty

_COUNTS_SCHEMA = "customer_state string, year int, month int, n long, batch_id int"

_ROWS_SCHEMA = StructType(
    SILVER_SCHEMAS["silver_orders"].fields
    + [StructField(name, IntegerType()) for name in ("bucket", "period", "batch_id")]
)


def arriving(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """The files of raw ``table`` arriving in ``folder``, read as a stream with its schema."""
    return stored_stream(spark, folder, RAW_SCHEMAS[table], files_per_batch)


def stored_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """The files under ``folder`` as a stream; a micro-batch takes all new ones unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_orders(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Repair and enrich arriving order rows as bronze, appended to the month layout."""
    rows = bronze_orders(arriving(spark, source, "shop_orders"))
    return (
        rows.writeStream.format("parquet")
        .partitionBy(*MONTH_PARTITIONED)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )


def dedup_reviews(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Store arriving reviews, dropping any row equal in every column to one already stored.

    The seen rows live in the state store, keyed by the whole row, so the check holds across
    micro-batches and restarts.
    """
    rows = arriving(spark, source, "order_reviews").dropDuplicates()
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )


def silver_orders_stream(
    spark: SparkSession, orders_source: str, items_source: str, output: str, checkpoint: str
) -> StreamingQuery:
    """The delivered-item fact kept current from two arriving streams, orders and items.

    A stream-stream inner join keeps both sides in state, so an item arriving before its order,
    or long after it, still meets it exactly once. No watermark is set because the data promises
    no bound on how late an item may be.
    """
    orders = arriving(spark, orders_source, "shop_orders")
    items = arriving(spark, items_source, "order_items")
    fact = silver.silver_orders(bronze_orders(orders), items)
    return (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def kpi_sales_per_category_stream(
    spark: SparkSession, fact_source: str, products: DataFrame, output: str, checkpoint: str
) -> StreamingQuery:
    """Monthly sales per category kept current from the streamed fact table.

    The running aggregate lives in the state store, one row per category and month; each
    micro-batch rewrites the small KPI table with the complete, updated result, so late rows add
    to earlier months.
    """
    fact = stored_stream(spark, fact_source, SILVER_SCHEMAS["silver_orders"])
    kpi = gold.kpi_sales_per_category(fact, products)
    return (
        kpi.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(output))
        .trigger(availableNow=True)
        .start()
    )


def kpi_orders_per_state_stream(
    spark: SparkSession, fact_source: str, customers: DataFrame, output: str, checkpoint: str
) -> StreamingQuery:
    """Monthly distinct delivered orders per state kept current from the streamed fact table.

    Streams cannot count distinct values directly. The state store keeps every (state, month,
    order) key seen so far, so each micro-batch emits only keys new to it; their counts are added
    to the stored counts, one small row per state and month. Counts are stored per micro-batch
    version, so a replayed batch recomputes its version from the one before instead of adding
    twice; the result is the latest version.
    """
    fact = stored_stream(spark, fact_source, SILVER_SCHEMAS["silver_orders"])
    new_keys = (
        fact.select("order_id", "customer_id", "year", "month")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .where(F.col("order_id").isNotNull())
        .select("customer_state", "year", "month", "order_id")
        .dropDuplicates()
    )
    versions = f"{output}/_versions"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        delta = batch.groupBy("customer_state", "year", "month").agg(F.count(F.lit(1)).alias("n"))
        stored = read_or_empty(session, versions, _COUNTS_SCHEMA)
        before = stored.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        merged = stored.where(F.col("batch_id") == before).drop("batch_id").unionByName(delta)
        grouped = (
            merged.groupBy(
                null_safe_key("customer_state").alias("__k"), "year", "month"
            ).agg(F.first("customer_state").alias("customer_state"), F.sum("n").alias("n"))
            .drop("__k")
        )
        (
            grouped.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(versions)
        )

    return (
        new_keys.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )


def latest_orders_per_state(spark: SparkSession, output: str) -> DataFrame:
    """The current KPI rows of :func:`kpi_orders_per_state_stream`: its latest count version."""
    stored = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{output}/_versions")
    latest = stored.agg(F.max("batch_id")).first()[0]
    counts = stored.where(F.col("batch_id") == latest)
    return gold._kpi_rows(counts, gold.ORDERS_PER_STATE, "customer_state", F.col("n"))


def latest_state_stream(spark: SparkSession, source: str, table: str, checkpoint: str) -> StreamingQuery:
    """Merge arriving order rows into the current-state orders table under ``table``.

    Each micro-batch is one merge and rewrites only the buckets of its orders; a replayed micro-batch repeats
    its merge. An older snapshot arriving later never replaces a newer one.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        current_orders.merge_orders(batch.sparkSession, table, batch, merge=batch_id)

    return (
        arriving(spark, source, "shop_orders")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )


def daily_orders_with_cutoff(
    spark: SparkSession, source: str, output: str, checkpoint: str, lateness: str = "2 days"
) -> StreamingQuery:
    """Purchases per one-day event-time window, finalised once the watermark passes the window.

    The watermark trails the latest purchase time seen by ``lateness``; rows older than that
    are dropped, and each day's count is appended once, when its window closes.
    """
    ts = F.col("order_purchase_timestamp")
    # Watermarks need an instant; read the zone-less purchase time as UTC, so windows are calendar
    # days of the wall-clock time whatever the session time zone is.
    seconds = (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
    rows = arriving(spark, source, "shop_orders").where(ts.isNotNull())
    counted = (
        rows.withColumn("event_time", F.timestamp_seconds(seconds))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.date_from_unix_date(
                F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")
            ).alias("day"),
            "orders",
        )
    )
    return (
        counted.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )


def cumulative_sales_stream(
    spark: SparkSession, fact_source: str, output: str, checkpoint: str, buckets: int = 16
) -> StreamingQuery:
    """Customer running totals kept correct as fact rows stream in, late purchases included.

    Rows are kept in a copy partitioned by a hash bucket of the customer id, the purchase month and
    the micro-batch, so a replayed batch overwrites rather than duplicates. In each bucket, a
    micro-batch recomputes the totals from its earliest purchase month on, starting from what the
    customers spent before, and replaces those months of the result. So purchases that arrive in order
    rewrite the latest month alone, a late one corrects every later total of its customer, and the
    result always equals the batch build over the rows seen so far.
    """
    fact = stored_stream(spark, fact_source, SILVER_SCHEMAS["silver_orders"])
    rows_path = f"{output}/_rows"
    result_path = f"{output}/totals"
    bought = F.col("order_purchase_timestamp")
    bucket = F.pmod(F.xxhash64(F.col("customer_id")), F.lit(buckets)).cast("int")
    # Rows without a purchase time come first, as in the running total.
    period = F.coalesce(F.year(bought) * 100 + F.month(bought), F.lit(0))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", bucket).withColumn("period", period)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keyed = placed(batch)
        (
            keyed.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "period", "batch_id")
            .parquet(rows_path)
        )
        starts = keyed.groupBy("bucket").agg(F.min("period").alias("first")).collect()
        if not starts:
            return
        changed, settled = F.lit(False), F.lit(False)
        for start in starts:
            own = F.col("bucket") == start["bucket"]
            changed |= own & (F.col("period") >= start["first"])
            settled |= own & (F.col("period") < start["first"])
        stored = session.read.schema(_ROWS_SCHEMA).parquet(rows_path).where(F.col("batch_id") <= batch_id)
        rows = stored.where(changed).select("customer_id", "order_id", bought, "total_price")
        buyers = rows.select(F.col("customer_id").alias("buyer")).distinct()
        # All that a customer spent before counts as one purchase, at the time of the last of them.
        before = (
            stored.where(settled)
            .groupBy("customer_id")
            .agg(F.max(bought).alias("order_purchase_timestamp"), F.sum("total_price").alias("total_price"))
            .join(buyers, F.col("customer_id").eqNullSafe(F.col("buyer")), "left_semi")
            .withColumn("order_id", F.lit(None).cast("string"))
        )
        dated = rows.unionByName(before).withColumns(date_parts(bought))
        (
            placed(gold.cumulative_sales(dated))
            .where(changed)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "period")
            .parquet(result_path)
        )

    return (
        fact.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
