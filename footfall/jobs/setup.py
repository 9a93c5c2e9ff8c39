"""Result store initialisation and threshold maintenance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators.thresholds import get_latest_changes, with_status
from footfall.schemas import (
    VALIDATED_THRESHOLDS,
    THRESHOLD_COLUMNS,
    PARK_THRESHOLDS,
    THRESHOLD_CHANGES,
    Layout,
)
from footfall.sinks.table import Store

RESULT_TABLES = (
    schemas.OCCUPANCY,
    schemas.BALANCES,
    schemas.TRAFFIC,
    schemas.NET_PER_MINUTE,
    schemas.CURRENT_ALERTS,
    schemas.PARK_TOTAL,
    schemas.PARK_ALERTS,
    schemas.STAYS,
    schemas.ROUTES,
    schemas.ALERT_LOG,
    VALIDATED_THRESHOLDS,
    PARK_THRESHOLDS,
)

# Deletes are kept as tombstones so that an older, late-arriving edit cannot restore a deleted area.
LATEST_EDITS = Layout("threshold_edits", THRESHOLD_CHANGES.columns, keys=("area_id",))


def create_result_tables(store: Store) -> None:
    """Create any missing result tables, leaving existing data intact."""
    for spec in RESULT_TABLES:
        store.table(spec).create()


def load_thresholds(store: Store, thresholds: DataFrame) -> None:
    """Upsert thresholds by area. Invalid rows are also loaded, with the validation error in `status`."""
    table = store.table(VALIDATED_THRESHOLDS)
    table.create()
    table.upsert(with_status(thresholds))


def load_plans(store: Store, plans: DataFrame) -> None:
    """Upsert park-wide thresholds by operating plan."""
    table = store.table(PARK_THRESHOLDS)
    table.create()
    table.upsert(plans)


def apply_threshold_changes(store: Store, changes: DataFrame) -> None:
    """Merge staff edits into the threshold table, tolerating duplicate and out-of-order delivery."""
    edits_table = store.table(LATEST_EDITS)
    edits_table.create()
    edits_table.upsert(get_latest_changes(edits_table.read().unionByName(changes)))
    store.table(VALIDATED_THRESHOLDS).upsert(
        with_status(edits_table.read()), delete=F.col("is_delete")
    )


def read_thresholds_with_edit_time(store: Store) -> DataFrame:
    """Return the stored thresholds with `changed_at`, the time of their latest edit (null if never edited)."""
    edits = store.table(LATEST_EDITS).read().select("area_id", "changed_at")
    thresholds = store.table(VALIDATED_THRESHOLDS).read()
    return thresholds.join(edits, "area_id", "left").select(
        "area_id", *THRESHOLD_COLUMNS, "changed_at"
    )
