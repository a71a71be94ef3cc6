"""Streaming upkeep of the contracts table and of the per-product contract date facts.

New contract-lot export files are read as a file stream with the fixed raw
schema. Repeats, within or across batches, are removed by a streaming
``dropDuplicates`` whose state, a digest per row, is kept in the query's
checkpoint, so a restart neither loses nor repeats rows. For large state, run the session
with the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procura.operators.contracts import CONTRACT_COLUMNS, FACT_COLUMNS, apply_contract_defaults, date_cells, facts_from_cells, lot_columns
from procura.sources.schemas import CONTRACT_LOTS
from procura.sources.sinks import committed_tag_path, committed_versions, replace_table


def contract_lot_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Contract-lot Parquet files arriving in ``source_dir``, as a stream with the raw schema."""
    reader = spark.readStream.schema(CONTRACT_LOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def distinct_new_rows(stream: DataFrame, columns: Sequence[str] = CONTRACT_COLUMNS) -> DataFrame:
    """``columns`` of the renamed rows, each distinct row once over the whole stream (blank and null still differ)."""
    return lot_columns(stream, columns).dropDuplicates(["whole_row"]).drop("whole_row")


def start_contracts_merge(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new distinct contract row, cleaned and labelled, to the contracts table.

    Defaults apply to single rows after de-duplication, so written rows never
    change and the table equals the batch cleaning of everything received.
    The Parquet sink commits each micro-batch exactly once.
    """
    rows = apply_contract_defaults(distinct_new_rows(contract_lot_stream(spark, source_dir, max_files_per_trigger)))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def _batch_version(batch_id: int) -> str:
    return f"v=b{batch_id:012d}"


def _changes(state_dir: str) -> str:
    return f"{state_dir}/changes"


def _merged(state_dir: str) -> str:
    return f"{state_dir}/merged"


def current_date_cells(spark: SparkSession, state_dir: str) -> DataFrame:
    """(product, date) cells: the last merged table and the changes of later batches, prices summed, ids united."""
    merged = committed_versions(spark, _merged(state_dir))[-1:]
    after = merged[0].split("-")[0] if merged else ""
    later = [v for v in committed_versions(spark, _changes(state_dir)) if v.split("-")[0] > after]
    paths = [f"{_merged(state_dir)}/{v}" for v in merged] + [f"{_changes(state_dir)}/{v}" for v in later]
    if not paths:
        raise FileNotFoundError(f"no complete batch under {state_dir}")
    return spark.read.parquet(*paths).groupBy("spgz_name", "contract_date").agg(
        F.sum("contracts_price").cast("decimal(25,2)").alias("contracts_price"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("contract_ids")))).alias("contract_ids"),
    )


def add_date_changes(new_rows: DataFrame, batch_id: int, state_dir: str, merge_every: int) -> None:
    """Store the cells of one micro-batch of new distinct rows; other cells are not read or written.

    Every ``merge_every`` batches the changes are merged into one table, so
    readers never open more than that many of them. Both writes are named after
    the batch and made only if missing, so a batch replayed after a stop counts
    once.
    """
    spark, tag = new_rows.sparkSession, _batch_version(batch_id)
    if committed_tag_path(spark, _changes(state_dir), tag) is None:
        replace_table(date_cells(new_rows), _changes(state_dir), tag=tag)
    if (batch_id + 1) % merge_every == 0 and committed_tag_path(spark, _merged(state_dir), tag) is None:
        replace_table(current_date_cells(spark, state_dir), _merged(state_dir), tag=tag)


def start_date_facts_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = 50,
) -> StreamingQuery:
    """Keep the per-product contract date facts current as contract lots stream in."""
    rows = distinct_new_rows(contract_lot_stream(spark, source_dir, max_files_per_trigger), FACT_COLUMNS)
    writer = rows.writeStream.foreachBatch(lambda df, batch_id: add_date_changes(df, batch_id, state_dir, merge_every))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_date_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Date facts of everything received; a late row also changes the gap of the date before it."""
    return facts_from_cells(current_date_cells(spark, state_dir))
