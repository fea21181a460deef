"""Streaming sources backed by Parquet landing folders or replays of stored tables."""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from os import PathLike

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from returnrisk.errors import SourceError
from returnrisk.functions.times import epoch_micros
from returnrisk.schemas import TABLE_SCHEMAS, to_ddl
from returnrisk.scratch import scratch_scope
from returnrisk.session import create_local_df
from returnrisk.sources.files import SharedPath
from returnrisk.sources.store import Store, replacing_writer
from returnrisk.sources.tables import Source, SourceLike, as_source, conform_to_schema

BATCH_ROWS_SETTING = "spark.returnrisk.replayBatchRows"
DEFAULT_BATCH_ROWS = 100_000_000
MIN_REPLAY_BATCHES = 3

# The arrival timestamp column of each table.
ARRIVAL_TIMES = {
    "transaction_lines": "loaded_at",
    "score_log": "scored_at",
    "feature_rows": "submitted_at",
}


@dataclass(frozen=True)
class Feed:
    """A landing folder that an upstream loader adds Parquet files to.

    A job processes the available files, at most ``files_per_batch`` per micro-batch, then stops.
    Rerunning it with the same destination resumes from the checkpoint.
    """

    folder: str | PathLike
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        if not SharedPath(spark, self.folder).exists():
            raise SourceError(f"Feed folder not found: {self.folder}")
        reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return conform_to_schema(reader.parquet(str(self.folder)), TABLE_SCHEMAS[table])

    def deliveries(self) -> Iterator[None]:
        """Yield whenever there is input to process."""
        yield


@dataclass(frozen=True, kw_only=True)
class Replay(Feed):
    """A feed that replays a stored table unchanged, in equal-sized batches by arrival time.

    Each run ingests the files added since the previous run as one *generation*. It copies their
    rows in a single scan, partitioned into deliveries of about ``replayBatchRows`` rows, and moves
    those into the feed folder one at a time. Rows with the same timestamp stay together. Ingested
    files must not be modified or deleted, and with ``in_order`` new rows must be the latest.
    """

    rows: DataFrame
    table: str
    staging: Store
    in_order: bool = False

    def _take_on_new_files(self) -> int:
        """Stage the rows of new files and return the number of generations."""
        arrival_time = F.coalesce(epoch_micros(ARRIVAL_TIMES[self.table]), F.lit(0))
        df = self.rows.withColumns({"_file": F.input_file_name(), "_at": arrival_time})
        file_stats = df.groupBy("_file").agg(
            F.count("*").alias("size"),
            F.min("_at").alias("first"),
            F.max("_at").alias("last"),
            F.bit_xor(F.xxhash64("_at")).alias("checksum"),
        )
        files = set(file_stats.collect())
        staged_files = set()
        generation = 0
        while self.staging.path(f"files-{generation}").is_committed():
            staged_files.update(self.staging.scan(f"files-{generation}").collect())
            generation += 1
        new_files = files - staged_files
        max_time = max((file.last for file in staged_files), default=-math.inf)
        if (
            not staged_files <= files
            or self.in_order
            and any(file.first <= max_time for file in new_files)
        ):
            raise SourceError(
                f"Table {self.table} has changed, other than by gaining later files, since it was "
                f"replayed in {self.staging.location}. Use a new destination"
            )
        if not new_files:
            return generation
        if staged_files:
            df = df.filter(F.col("_file").isin([file["_file"] for file in new_files]))
        self._stage(df.drop("_file"), sum(file.size for file in new_files), generation)
        manifest = create_local_df(df.sparkSession, new_files, dict(file_stats.dtypes))
        self.staging.replace(f"files-{generation}", manifest)
        return generation + 1

    def _stage(self, df: DataFrame, num_rows: int, generation: int) -> None:
        batch_rows = int(
            df.sparkSession.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS))
        )
        num_batches = max(MIN_REPLAY_BATCHES, math.ceil(num_rows / batch_rows))
        discretizer = QuantileDiscretizer(
            numBuckets=num_batches,
            inputCol="_at",
            outputCol="_span",
            relativeError=0.1 / num_batches,
        )
        input_df = df.withColumn("_at", F.col("_at").cast("double"))
        bucketed = (
            discretizer.fit(input_df)
            .transform(input_df)
            .withColumn("delivery", F.expr("int(_span)"))
        )
        writer = replacing_writer(bucketed.drop("_at", "_span")).partitionBy("delivery")
        writer.parquet(str(self.staging.path(f"rows-{generation}")))

    def deliveries(self) -> Iterator[None]:
        folder = SharedPath(self.staging.spark, self.folder)
        num_generations = self._take_on_new_files()
        # A previous run may have stopped before processing the files it delivered.
        if folder.names() or not num_generations:
            yield
        for generation in range(num_generations):
            staging_path = self.staging.path(f"rows-{generation}")
            for delivery in staging_path.numbers("delivery="):
                (staging_path / f"delivery={delivery}").rename(
                    folder / f"{generation}-{delivery}"
                )
                yield


FeedLike = Feed | SourceLike
BatchHandler = Callable[[DataFrame, int], object]


def resolve_feed(
    source: FeedLike, table: str, store: Store, in_order: bool = False
) -> Feed:
    """Return ``source`` if it is already a feed, otherwise a replay of its ``table``."""
    if isinstance(source, Feed):
        return source
    df = as_source(store.spark, source).read(table)
    staging = Store(store.spark, str(store.path(f"replay/{table}")))
    folder = staging.path("delivered")
    folder.make_folder()
    return Replay(str(folder), rows=df, table=table, staging=staging, in_order=in_order)


def resolve_static_tables(
    spark: SparkSession, source: FeedLike, tables: SourceLike | None
) -> Source:
    """Return a job's static lookup tables: ``tables`` if given, otherwise the replayed source."""
    if tables is None and isinstance(source, Feed):
        raise SourceError(
            "This job needs tables to look things up in, besides its feed"
        )
    return as_source(spark, tables or source)


def foreach_batch_sink(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Build a sink that calls ``handler(batch_df, batch_id)``, then releases its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def consume(feed: Feed, store: Store, sinks: Mapping[str, DataStreamWriter]) -> None:
    """Run the named sinks over all available feed data, checkpointing in the store.

    Checkpoints from a different or unknown feed are rejected, as rows could be processed twice.
    """
    for name in sinks:
        if store.path(f"checkpoints/{name}").exists() and not store.knows_input(name):
            raise SourceError(
                f"The checkpoint of {name} in {store.location} names no feed"
            )
        store.require_same_input(name, SharedPath(store.spark, feed.folder).absolute())
    for _ in feed.deliveries():
        queries = []
        try:
            for name, sink in sinks.items():
                checkpoint = str(store.path(f"checkpoints/{name}"))
                queries.append(
                    sink.trigger(availableNow=True).start(checkpointLocation=checkpoint)
                )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
