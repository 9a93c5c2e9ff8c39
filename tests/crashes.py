"""A fault-injecting store that simulates a process crash immediately after each write."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException

from footfall.schemas import Layout
from footfall.sinks.parquet import ParquetStore, ParquetTable

CRASH_MESSAGE = "simulated crash"


class SimulatedCrash(Exception):
    pass


class _CrashingTable(ParquetTable):
    def _write(self, df, replaced, write_id, metadata) -> list[list[str]]:
        is_new_write = write_id is not None and not self.has(write_id)
        directories = super()._write(df, replaced, write_id, metadata)
        if is_new_write:
            raise SimulatedCrash(CRASH_MESSAGE)
        return directories


class CrashingStore(ParquetStore):
    """A store in which every write with a write ID fails once, after it has been committed."""

    def table(self, spec: Layout) -> ParquetTable:
        return _CrashingTable(self.spark, f"{self.path}/{spec.name}", spec)


def retry_until_success(run_job: Callable[[], None]) -> int:
    """Retry `run_job` after each simulated crash, as a scheduler would, and return the number of crashes."""
    for crash_count in range(20):
        try:
            run_job()
        except (SimulatedCrash, StreamingQueryException) as error:
            if CRASH_MESSAGE not in str(error):
                raise
        else:
            return crash_count
    raise AssertionError("the job makes no progress")
