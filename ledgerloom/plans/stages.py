"""Idempotent pipeline stages that commit at most once per warehouse."""

from collections.abc import Callable

from ledgerloom.sources.bank import Bank
from ledgerloom.sources.warehouse import Change, CommitMarker, Warehouse


def run_stage_once(
    warehouse: Warehouse, stage: str, build_changes: Callable[[], list[Change]]
) -> None:
    """Commit a stage's changes together with its completion marker. Skip the stage if the marker already exists."""
    if not is_stage_complete(warehouse, stage):
        warehouse.commit(
            [
                *build_changes(),
                CommitMarker(_stage_marker_key(stage), warehouse.version + 1),
            ]
        )


def is_stage_complete(warehouse: Warehouse, stage: str) -> bool:
    return warehouse.mark(_stage_marker_key(stage)) is not None


def read_stage_snapshot(warehouse: Warehouse, stage: str) -> Bank:
    """Return the tables as of the version committed by a completed stage."""
    return Warehouse(
        warehouse.spark, warehouse.root, warehouse.mark(_stage_marker_key(stage))
    ).bank()


def _stage_marker_key(stage: str) -> str:
    return f"stage:{stage}"
