"""Branch summaries exposed as named views for SQL users.

The views are registered in the catalog, so any session sharing that catalog can query them. They
are not materialized. For a warehouse, they select from its table views, which are refreshed on
every commit, so the results reflect every posting.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.reports.branches import (
    SUMMARY_INPUTS,
    management_report_sql,
    performance_sql,
)
from ledgerloom.sources.warehouse import Warehouse

PERFORMANCE_VIEW = "vw_branch_performance"
MANAGEMENT_VIEW = "branch_level_report"
DEFINITIONS = {
    PERFORMANCE_VIEW: performance_sql(),
    MANAGEMENT_VIEW: management_report_sql(),
}


def publish_views(
    warehouse: Warehouse,
    database: str | None = None,
    views: Iterable[str] = tuple(DEFINITIONS),
) -> None:
    """Create or replace `views` over a warehouse. If `database` is set, also register them and all tables there."""
    if database:
        warehouse.register(database)
    create_views(warehouse.spark, warehouse.expose(*SUMMARY_INPUTS), database, views)


def create_views(
    spark: SparkSession,
    table_refs: dict[str, str],
    database: str | None,
    views: Iterable[str],
) -> None:
    """Create or replace `views` in the current database and in `database`. `table_refs` maps tables to SQL references."""
    for view in views:
        for name in [view, f"`{database}`.{view}"] if database else [view]:
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {DEFINITIONS[view].format(**table_refs)}"
            )


def join_branch_views(spark: SparkSession) -> DataFrame:
    """Join the published performance and management views on branch name."""
    return spark.sql(
        f"SELECT * FROM {PERFORMANCE_VIEW} JOIN {MANAGEMENT_VIEW} USING (branch_name)"
    )
