"""Track completed steps so that an interrupted run can be resumed."""

import json
from collections.abc import Callable
from copy import copy
from typing import TypeVar

from pyspark.sql import SparkSession

from starmart.sources.filesystem import Location

Result = TypeVar("Result")


class Progress:
    """A no-op progress tracker that stores no state and always runs every step."""

    def once(self, step: str, action: Callable[[], Result]) -> Result:
        """Run ``action`` unless ``step`` is recorded as complete, and return the step's result."""
        return action()

    def within(self, stage: str) -> "Progress":
        """Return a tracker scoped to ``stage``, so step names can be reused across stages."""
        return self


class PersistentProgress(Progress):
    """A progress tracker that writes a marker file per completed step to a run-specific folder.

    A run can stop after a step finishes but before its marker is written, so every step must be
    idempotent. Results are stored as JSON so that a resumed run can reuse and report them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark.sparkContext, folder)
        self._stages: tuple[str, ...] = ()

    def once(self, step: str, action: Callable[[], Result]) -> Result:
        marker = self._folder / f"{self.full_name(step)}.json"
        if marker.exists():
            return json.loads(marker.read_text())
        result = action()
        marker.write_text(json.dumps(result))
        return result

    def within(self, stage: str) -> Progress:
        stage_progress = copy(self)
        stage_progress._stages = (*self._stages, stage)
        return stage_progress

    def full_name(self, step: str) -> str:
        """A step's name behind those of its stages, such as ``warehouse.stg.fact_payroll``."""
        return ".".join((*self._stages, step))


NO_OP_PROGRESS = Progress()
