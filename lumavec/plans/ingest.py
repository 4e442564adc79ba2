"""Ingest a downloaded dataset or a folder library into an image table with sequential ids. Bytes are stored unmodified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.operators.datasets import (
    deduplicate_records,
    select_split,
    build_verification_report,
    verify_records,
)
from lumavec.operators.library import label_files
from lumavec.operators.numbering import positions
from lumavec.operators.sizing import broadcast_if_small, is_broadcastable
from lumavec.plans.outcome import WriteResult
from lumavec.sources.catalog import (
    append_table,
    open_table,
    overwrite_table,
    write_quarantine,
)
from lumavec.workspace import materialize


def ingest_dataset(
    records: DataFrame, manifest: DataFrame, edition: str, split: str, table: str
) -> WriteResult:
    """Overwrite ``table`` (id, image, label) with the split's records that match the manifest."""
    split_records = select_split(records, edition, split)
    statuses = materialize(verify_records(split_records, manifest))
    quarantined = write_quarantine(
        statuses.filter("status != 'ok'").withColumnRenamed("status", "reason"), table
    )
    images = _assign_record_ids(split_records, statuses.filter("status = 'ok'")).select(
        "id", "image", "label"
    )
    return WriteResult(overwrite_table(images, table), quarantined)


def ingest_unverified(
    records: DataFrame, edition: str, split: str, table: str
) -> DataFrame:
    """Overwrite ``table`` (id, image, label) with all of the split's records."""
    split_records = select_split(records, edition, split)
    images = _assign_record_ids(
        split_records, split_records.select("record_no").distinct()
    ).select("id", "image", "label")
    return overwrite_table(images, table)


def append_split(records: DataFrame, edition: str, split: str, table: str) -> DataFrame:
    """Append the split's images with new ids, leaving existing rows unchanged.

    The table stores each appended ``record_no``, which makes the load idempotent.
    """
    spark = records.sparkSession
    if "record_no" not in open_table(spark, table).columns:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:table) ADD COLUMNS (record_no bigint)",
            {"table": table},
        )
    existing = open_table(spark, table)
    split_records = select_split(records, edition, split).filter("image IS NOT NULL")
    existing_keys = existing.select("record_no").filter("record_no IS NOT NULL")
    new_keys = (
        split_records.select("record_no")
        .distinct()
        .join(existing_keys, "record_no", "left_anti")
    )
    next_id = existing.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0]
    return append_table(_assign_record_ids(split_records, new_keys, next_id), table)


def _assign_record_ids(
    records: DataFrame, accepted_keys: DataFrame, start: int = 0
) -> DataFrame:
    """Deduplicate the accepted records and assign sequential ids in ``record_no`` order.

    If the ids are small enough to broadcast, only the images of duplicated records are shuffled.
    """
    duplicate_flags = records.groupBy("record_no").agg(
        (F.count("*") > 1).alias("repeated")
    )
    keys = duplicate_flags.join(accepted_keys, "record_no", "left_semi").select(
        F.struct("record_no", "repeated").alias("key")
    )
    ids = materialize(positions(keys, "key", "id", start).select("key.*", "id"))
    records = records.select("record_no", "image", "label")
    if not is_broadcastable(ids):
        # Both steps partition by record_no, so the images are shuffled once.
        return deduplicate_records(records).join(ids.drop("repeated"), "record_no")
    unique, duplicates = (
        records.join(F.broadcast(ids.filter(predicate)), "record_no")
        for predicate in ("NOT repeated", "repeated")
    )
    return unique.unionByName(deduplicate_records(duplicates)).drop("repeated")


def check_dataset(
    records: DataFrame, manifest: DataFrame, report_table: str
) -> tuple[DataFrame, bool]:
    """Write the verification report, and return it along with whether the whole dataset passed."""
    report = overwrite_table(build_verification_report(records, manifest), report_table)
    return report, report.filter("status != 'ok'").isEmpty()


def ingest_library(
    files: DataFrame, class_names: DataFrame, root: str, table: str
) -> WriteResult:
    """Overwrite ``table`` with the library's image files, with ids in path order and labels from the class folders."""
    labelled = label_files(files, class_names, root)
    statuses = materialize(labelled.select("path", "size_bytes", "reason"))
    quarantined = write_quarantine(statuses.filter("reason IS NOT NULL"), table)
    ids = broadcast_if_small(positions(statuses.filter("reason IS NULL"), "path", "id"))
    images = labelled.join(ids, "path").select(
        "id", "path", "format", "label", F.col("content").alias("image")
    )
    return WriteResult(overwrite_table(images, table), quarantined)
