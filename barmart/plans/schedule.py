"""Weekday job that runs a full load and then builds the models, as two retryable tasks.

The tasks share only stored tables, so a scheduler can run them as separate applications.
"""

import logging
import time
from collections.abc import Callable

from barmart.plans.refresh import build_models, load_full
from barmart.sources.inputs import read_external_files
from barmart.sources.schemas import SECURITY_MASTER
from barmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Retry policy, applied to each task separately.
MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 300


def load_task(warehouse: Warehouse, extract_path: str) -> None:
    """Overwrite the landing table with the extract."""
    load_full(
        warehouse, read_external_files(warehouse.spark, extract_path), extract_path
    )


def transform_task(
    warehouse: Warehouse,
    master_path: str,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Rebuild the staging, dimension and fact tables from the landing table."""
    master = read_external_files(warehouse.spark, master_path, SECURITY_MASTER)
    build_models(warehouse, master, on_written)


def run_weekday_job(
    warehouse: Warehouse,
    extract_path: str,
    master_path: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Run the load task and, once it succeeds, the transform task, retrying each on failure."""
    _run_with_retries("load", lambda: load_task(warehouse, extract_path), retry_delay)
    _run_with_retries(
        "transform",
        lambda: transform_task(warehouse, master_path, on_written),
        retry_delay,
    )


def _run_with_retries(
    task_name: str, task: Callable[[], None], retry_delay: float
) -> None:
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            task()
            return
        except Exception as error:
            if not retries_left:
                raise
            log.warning(
                "task %s failed and is retried in %s s: %s",
                task_name,
                retry_delay,
                error,
            )
            time.sleep(retry_delay)
