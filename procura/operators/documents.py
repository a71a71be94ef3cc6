"""Draft contract documents and bulk-load JSON exports of the search document sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from procura.sources.sinks import write_if_absent

BULK_BATCH = 10_000


def contract_document_rows(last_lots: DataFrame, forecast_month: DataFrame, restriction_hits: DataFrame) -> DataFrame:
    """One row per lot of each product's last contract, with the product's next forecast contract.

    start_date is the first forecast date; end_date adds the forecast gap, a
    number of months, as that many days; entity_id is the best
    restriction entry for the lot's product name, '' when none.
    """
    first_step = forecast_month.where(F.col("step") == 1).select(
        F.col("spgz_name").alias("_for"), F.col("contract_date").alias("start_date"), "next_contract_delta"
    )
    rows = last_lots.join(first_step, last_lots.for_spgz_name.eqNullSafe(first_step._for))
    hits = restriction_hits.select(F.col("query").alias("_q"), F.col("entity_id").alias("_entity"))
    rows = rows.join(hits, rows.spgz_name == hits._q, "left")
    return rows.select(
        "for_spgz_name",
        "contract_id",
        "lot_number",
        "start_date",
        F.date_add("start_date", F.col("next_contract_delta")).alias("end_date"),
        F.year("start_date").cast("string").alias("year"),
        F.col("contract_price").alias("nmc"),
        F.col("spgz_name").alias("characteristic_name"),
        "spgz_code",
        "kpgz_code",
        "kpgz_name",
        F.col("supplier_selection_method").alias("select_type"),
        F.coalesce(F.col("_entity"), F.lit("")).alias("entity_id"),
    )


def contract_document(rows: DataFrame) -> DataFrame:
    """Nested draft contract per product as JSON: header ids, lot entity and one entry per lot.

    Each lot entry carries its delivery schedule (start, end, year), start
    price and the product enumeration (position code, category code and
    name, supplier selection type). Fields that the buyer fills in later
    (address, units, amounts, customer, type ids) are ''.
    """
    blank = F.lit("")
    lot = F.struct(
        F.struct(
            F.struct(
                F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
                F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
            ).alias("dates"),
            blank.alias("deliveryAmount"),
            blank.alias("deliveryConditions"),
            F.col("year").alias("year"),
        ).alias("DeliverySchedule"),
        F.struct(blank.alias("gar_id"), blank.alias("text")).alias("address"),
        F.col("entity_id").alias("entityId"),
        blank.alias("id"),
        F.col("lot_number").alias("lotNumber"),
        F.col("nmc").cast("string").alias("nmc"),
        blank.alias("okei_code"),
        blank.alias("purchaseAmount"),
        F.array(
            F.struct(
                F.col("characteristic_name").alias("characteristicName"),
                F.array(
                    F.struct(
                        F.col("spgz_code").alias("spgz_code"),
                        F.col("kpgz_name").alias("kpgz_name"),
                        F.col("kpgz_code").alias("kpgz_code"),
                    )
                ).alias("characteristicSpgzEnums"),
                blank.alias("conditionTypeId"),
                blank.alias("kpgzCharacteristicId"),
                blank.alias("okei_id"),
                F.col("select_type").alias("selectType"),
                blank.alias("typeId"),
            )
        ).alias("spgzCharacteristics"),
    )
    per_product = rows.groupBy("for_spgz_name", "contract_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("lot_number").alias("_k"), lot.alias("lot")))).alias("_lots"),
        F.max("entity_id").alias("lot_entity"),
    )
    doc = F.struct(
        F.col("contract_id").alias("id"),
        F.col("lot_entity").alias("lotEntityId"),
        blank.alias("CustomerId"),
        F.col("for_spgz_name").alias("spgzName"),
        F.transform("_lots", lambda x: x["lot"]).alias("rows"),
    )
    return per_product.select(
        F.col("for_spgz_name").alias("spgz_name"),
        "contract_id",
        F.size("_lots").alias("lots"),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"),
    )


def _defaults(df: DataFrame) -> DataFrame:
    """Null text becomes '' and a null number 0, as the bulk documents expect."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            cols.append(F.coalesce(F.col(field.name), F.lit("")).alias(field.name))
        elif isinstance(field.dataType, NumericType):
            cols.append(F.coalesce(F.col(field.name), F.lit(0).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def bulk_lines(docs: DataFrame, index_name: str) -> DataFrame:
    """Action line ``{"create": {"_index": ...}}`` followed by the document line, per document.

    Action and document stay adjacent in one ``value`` text, so files can be
    split anywhere between documents.
    """
    action = '{"create": {"_index": "' + index_name + '"}}'
    return _defaults(docs).select(
        F.concat(F.lit(action + "\n"), F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"})).alias("value")
    )


def export_bulk_documents(sets: dict[str, DataFrame], out_dir: str, rebuild: bool = False) -> dict[str, str]:
    """Write each document set as newline-delimited JSON, at most 10,000 documents per file.

    An existing complete set is left untouched unless ``rebuild`` is asked;
    a rebuild writes a whole new version. Returns the folder of each set.
    """
    written = {}
    for name, docs in sets.items():
        lines = bulk_lines(docs, name)
        written[name] = write_if_absent(
            lines, f"{out_dir.rstrip('/')}/{name}", rebuild=rebuild, fmt="text", maxRecordsPerFile=BULK_BATCH
        )
    return written
