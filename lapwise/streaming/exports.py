"""Ingest exported results files as they are delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.schemas import QUARANTINE, schema_of
from lapwise.sources import exports
from lapwise.sources.tables import Inputs, spread
from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import cached, materialize
from lapwise.streaming.runner import catch_up

LOAD_REPORT = schema_of(
    "file_name", "file_id", "deliveries", "loaded_lines", "bad_lines"
)
LOADED_LINES = schema_of("file_name", *exports.CLEANED_RESULTS.names)
BAD_LINES = schema_of("file_name", *QUARANTINE.names)


def _build_delivery_report(
    batch_df: DataFrame, existing_report_df: DataFrame
) -> DataFrame:
    """Build the report rows for the batch's file names. Line counts are null for files that still need loading."""
    return (
        existing_report_df.unionByName(
            batch_df.selectExpr("file_name", "file_id", "1L AS deliveries"),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(
            F.expr("min(file_id) AS file_id"),
            F.expr("sum(deliveries) AS deliveries"),
            F.expr("min_by(loaded_lines, file_id) AS loaded_lines"),
            F.expr("min_by(bad_lines, file_id) AS bad_lines"),
        )
    )


def _with_line_counts(report_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Fill in the line counts of the files that were just loaded."""
    counts_df = lines.groupBy("file_id").agg(
        F.expr("count_if(reason IS NULL) AS good"), F.expr("count(reason) AS bad")
    )
    return report_df.join(counts_df, "file_id", "left").withColumns(
        {
            "loaded_lines": F.expr("coalesce(loaded_lines, good, 0)"),
            "bad_lines": F.expr("coalesce(bad_lines, bad, 0)"),
        }
    )


def stream_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load results files, deduplicated by file name, and report the loaded lines, bad lines and deliveries of each.

    The delivery with the lowest ``file_id`` is kept. If it arrives late, its lines replace those of the duplicate.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    report_table = warehouse.live_table("load_report", LOAD_REPORT, "file_name")
    results_table = warehouse.live_table("exported_results", LOADED_LINES, "file_name")
    quarantine_table = warehouse.live_table("quarantine", BAD_LINES, "file_name")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if report_table.has(tag):
            return
        report_df = materialize(
            _build_delivery_report(batch_df, report_table.read_keys(batch_df)),
            "deliveries",
        )
        pending_df = report_df.filter("loaded_lines IS NULL")
        files_to_load_df = spread(batch_df, "file_id").join(
            pending_df, "file_id", "left_semi"
        )
        with cached(
            exports.read_lines(files_to_load_df, exports.RESULT_COLUMNS)
        ) as lines_df:
            results_table.upsert(
                exports.clean_results(lines_df, inputs.aliases),
                cleared=pending_df,
                tag=tag,
            )
            quarantine_table.upsert(
                exports.rejected(lines_df), cleared=pending_df, tag=tag
            )
            # Commit the report last, so that a retried batch finds the same files pending.
            report_table.upsert(_with_line_counts(report_df, lines_df), tag=tag)

    files_df = inputs.stream("export_files", files_per_batch).filter("kind = 'results'")
    catch_up(
        files_df.select("file_id", "file_name", "csv_text"),
        process_batch,
        warehouse,
        "export_files",
    )
    return report_table.read()
