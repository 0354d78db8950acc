"""Per-account running aggregates, persisted between batches in a state table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ledgerloom.functions import named_exprs
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.lineage import materialize, materialize_measured
from ledgerloom.operators.timeline import RunningAggregate, Timeline
from ledgerloom.sources.warehouse import Change, Upsert, Warehouse
from ledgerloom.streaming.sinks import require_order


@dataclass(frozen=True)
class AccountHistory:
    """Running `measures` per account in `tno` order, with their latest values stored in `table`."""

    table: str
    measures: dict[str, RunningAggregate]

    def totals(self, txns_df: DataFrame, **extra_aggregates: str) -> DataFrame:
        """Compute the measures and any `extra_aggregates` over all of each account's rows in `txns_df`."""
        aggregates = {
            name: f"{measure.function}({measure.value})"
            for name, measure in self.measures.items()
        }
        return txns_df.groupBy("acid").agg(
            *named_exprs(**aggregates, **extra_aggregates)
        )

    def advance(
        self, warehouse: Warehouse, batch_df: DataFrame
    ) -> tuple[DataFrame, list[Change]]:
        """Return the batch with running measures added to each row, and the changes that update the state table.

        Each account's stored totals are unioned in as a seed row ordered before the batch, so
        the transactions need no join and are shuffled only once.
        """
        totals_df, batch_stats = materialize_measured(
            self.totals(
                batch_df, arrived="count(*)", lowest="min(tno)", highest="max(tno)"
            ),
            accounts="count(*)",
            entries="coalesce(sum(arrived), 0)",
            lowest="min(lowest)",
            highest="max(highest)",
        )
        progress_marker = require_order(
            warehouse, self.table, "tno", batch_stats["lowest"], batch_stats["highest"]
        )
        totals_df = totals_df.select("acid", *self.measures)
        increments_df = batch_df.select(
            "*",
            *named_exprs(
                **{
                    _increment_column(name): measure.value
                    for name, measure in self.measures.items()
                }
            ),
        )

        first_tno = batch_stats["lowest"] or 0
        if self.table in warehouse:
            active_accounts_df = broadcast_if_small(
                totals_df.select("acid"), batch_stats["accounts"]
            )
            stored_df = materialize(
                warehouse.read(
                    self.table,
                    narrow=lambda df: df.join(active_accounts_df, "acid", "left_semi"),
                )
            )
            seed_df = stored_df.select(
                "acid",
                *named_exprs(
                    tno=f"{first_tno - 1}L",
                    **{_increment_column(name): name for name in self.measures},
                ),
            )
            increments_df = increments_df.unionByName(seed_df, allowMissingColumns=True)
            merge_exprs = {
                name: f"{measure.function}({name})"
                for name, measure in self.measures.items()
            }
            totals_df = (
                totals_df.union(stored_df)
                .groupBy("acid")
                .agg(*named_exprs(**merge_exprs))
                .to(stored_df.schema)
            )

        running_aggregates = {
            name: replace(measure, value=_increment_column(name))
            for name, measure in self.measures.items()
        }
        running_df = (
            Timeline.of(increments_df, "acid", "tno", row_count=batch_stats["entries"])
            .running(**running_aggregates)
            .result()
        )
        enriched_df = running_df.where(f"tno >= {first_tno}").select(
            *batch_df.columns, *self.measures
        )
        return enriched_df, [Upsert(self.table, totals_df, ("acid",)), progress_marker]


def _increment_column(measure_name: str) -> str:
    """Return the name of the column that holds a row's contribution to a measure."""
    return f"{measure_name}_step"
