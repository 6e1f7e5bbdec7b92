"""Run pipeline stages sequentially into one folder, with support for resuming interrupted runs.

Progress is tracked in empty marker files alongside the output, so resuming requires only the
output folder:

    _attempts/0001-fresh                    an attempt that started from scratch
    _attempts/0002-resumed                  an attempt that skipped completed stages
    scored_headlines/_FINISHED_BY_0001      written only after the stage succeeds
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from crestcast.sources import filesystem

log = logging.getLogger(__name__)

# A stage writes to the given path, overwriting its previous output.
Stage = Callable[[str], object]

_FINISHED_MARKER_PREFIX = "_FINISHED_BY_"


def run_stages(
    spark: SparkSession, stages: Mapping[str, Stage], folder: str, resume: bool = False
) -> dict[str, int]:
    """Run each stage with the output path `<folder>/<name>`, stopping at the first failure.

    With `resume`, a stage is skipped if it completed during the latest run and no upstream stage
    has been rerun since. Returns a mapping of stage name to the attempt number that completed it.
    """
    attempt, min_valid_attempt = _begin_attempt(spark, folder, resume)
    attempt_by_stage = {}
    for name, stage in stages.items():
        path = f"{folder}/{name}"
        attempt_by_stage[name] = get_last_finished_attempt(spark, path)
        if attempt_by_stage[name] >= min_valid_attempt:
            log.info(
                "keeping %s, which attempt %d finished", name, attempt_by_stage[name]
            )
        else:
            log.info("attempt %d: running %s", attempt, name)
            stage(path)
            filesystem.create_file(
                spark, f"{path}/{_FINISHED_MARKER_PREFIX}{attempt:04d}"
            )
            attempt_by_stage[name] = attempt
        min_valid_attempt = attempt_by_stage[name]
    return attempt_by_stage


def get_last_finished_attempt(spark: SparkSession, path: str) -> int:
    """Return the latest attempt number that completed the stage at `path`, or 0 if none did."""
    markers = [
        name
        for name in filesystem.list_names(spark, path)
        if name.startswith(_FINISHED_MARKER_PREFIX)
    ]
    return max(
        (int(name.removeprefix(_FINISHED_MARKER_PREFIX)) for name in markers), default=0
    )


def _begin_attempt(spark: SparkSession, folder: str, resume: bool) -> tuple[int, int]:
    """Record a new attempt and return its number and the number of its run's first attempt."""
    previous_attempts = [
        name.split("-") for name in filesystem.list_names(spark, f"{folder}/_attempts")
    ]
    attempt = max((int(number) for number, _ in previous_attempts), default=0) + 1
    fresh_attempts = [
        int(number) for number, kind in previous_attempts if resume and kind == "fresh"
    ]
    kind = "resumed" if fresh_attempts else "fresh"
    filesystem.create_file(spark, f"{folder}/_attempts/{attempt:04d}-{kind}")
    return attempt, max(fresh_attempts, default=attempt)
