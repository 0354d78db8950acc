"""Job entry points for the multi-step pipelines. Each reads `data_dir` and writes to the warehouse at `out_dir`."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import (
    dashboard,
    dictionary,
    end_to_end,
    loading,
    publications,
    weekly_posting,
)
from ledgerloom.postings.entries import append_feed
from ledgerloom.reports.branches import SUMMARY_INPUTS
from ledgerloom.reports.views import MANAGEMENT_VIEW, create_views
from ledgerloom.session import job, new_session
from ledgerloom.sources.locations import get_sql_table_refs, open_bank, working_copy
from ledgerloom.sources.warehouse import Warehouse


@job
def load_bank_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build a validated warehouse from the stored tables and both feeds, and return its control totals.

    The warehouse is created if it does not exist. If `database` is given, its tables are also registered in the catalog.
    """
    warehouse = Warehouse(spark, out_dir)
    loading.load_database(warehouse, open_bank(spark, data_dir))
    if database:
        warehouse.register(database)
    return loading.build_load_summary(warehouse)


@job
def run_report_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the eleven standard reports as tables, and return their control totals."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.commit(
        publications.publish_outputs(
            open_bank(spark, data_dir), publications.REPORT_OUTPUTS
        )
    )
    control_totals = publications.compute_control_totals(
        warehouse, publications.REPORT_OUTPUTS
    )
    return control_totals.selectExpr(
        "output_name AS report_name", "row_count", "control_total"
    )


@job
def run_fraud_case_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    **thresholds
) -> DataFrame:
    """Publish the four fraud screens and the management report, and return their control totals.

    The report is also created as a view over the bank tables at `out_dir` if they exist, otherwise
    over those at `data_dir`. If `database` is given, the view and outputs are also registered there.
    """
    warehouse = Warehouse(spark, out_dir)
    outputs = publications.build_fraud_outputs(**thresholds)
    warehouse.commit(publications.publish_outputs(open_bank(spark, data_dir), outputs))
    if database:
        warehouse.register(database)
    location = (
        warehouse.root
        if all(table in warehouse for table in SUMMARY_INPUTS)
        else data_dir
    )
    create_views(
        spark,
        get_sql_table_refs(spark, location, SUMMARY_INPUTS),
        database,
        [MANAGEMENT_VIEW],
    )
    return publications.compute_control_totals(warehouse, outputs)


@job
def run_bank_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run or resume the full batch pipeline, and return the per-account audit trail.

    If `database` is given, all warehouse tables and views are registered there.
    """
    warehouse = Warehouse(spark, out_dir)
    end_to_end.run_pipeline(warehouse, open_bank(spark, data_dir), database)
    return end_to_end.build_account_audit_trail(warehouse)


@job
def post_transfers_weekly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post transfers in weekly batches, resuming after the last committed batch, and return the batch log."""
    warehouse = working_copy(spark, data_dir, out_dir)
    weekly_posting.post_weekly(warehouse, open_bank(spark, data_dir).transfer_requests)
    return weekly_posting.read_posted_weeks(warehouse)


@job
def resume_transfer_posting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: stop weekly posting before its last commit, resume it, and return the batch log.

    The resumed run relies only on state persisted to disk. Use `post_transfers_weekly` for regular runs.
    """
    warehouse = working_copy(spark, data_dir, out_dir)
    requests = open_bank(spark, data_dir).transfer_requests
    weekly_posting.post_weekly(
        warehouse, requests, stop=lambda weeks_left: weeks_left == 0
    )
    return post_transfers_weekly(spark, data_dir, warehouse.root)


@job
def refresh_dashboard_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly dashboard table, ingest the transaction feed, refresh the affected months and return the table."""
    warehouse = working_copy(spark, data_dir, out_dir)
    warehouse.commit(dashboard.refresh_dashboard(warehouse))
    warehouse.commit(append_feed(warehouse, open_bank(spark, data_dir).txn_feed))
    warehouse.commit(dashboard.refresh_dashboard(warehouse))
    return warehouse.read(dashboard.DASHBOARD_TABLE)


@job
def publish_data_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the tables and views as a persistent database, and return the description and profile of each column."""
    warehouse = Warehouse(spark, out_dir)
    dictionary.publish_database(warehouse, open_bank(spark, data_dir), database)
    return dictionary.connect(new_session(spark), warehouse.root).table(
        dictionary.DICTIONARY_TABLE
    )
