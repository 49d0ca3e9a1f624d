"""Recover from a failed quality gate by rebuilding and publishing the marts from repaired bars."""

from pyspark.sql import DataFrame

from barmart.operators.bars import ALL_FIELDS, build_daily_bars
from barmart.operators.repair import to_extract, get_level_changes, repair_bars
from barmart.operators.sizing import kept_as_spread
from barmart.plans import refresh
from barmart.sources.warehouse import Warehouse

WITHHELD_BARS = "quarantine/withheld_bars"
LEVEL_CHANGES = "audit/level_changes"


def run_repaired(warehouse: Warehouse, actions: DataFrame, master: DataFrame) -> None:
    """Repair the landing bars, record every change, then rebuild the models and publish.

    The run is idempotent: the landing table is only read, and every output is overwritten.
    """
    bars = build_daily_bars(warehouse.landing.read(), ALL_FIELDS)
    with kept_as_spread(repair_bars(bars, actions)) as repaired:
        withheld = repaired.filter("scale IS NULL").drop("scale", "step")
        warehouse.table(WITHHELD_BARS).replace(withheld)
        warehouse.table(LEVEL_CHANGES).replace(get_level_changes(repaired, actions))
        refresh.build_models(warehouse, master, instead_of_landing=to_extract(repaired))
    refresh.publish(warehouse)
