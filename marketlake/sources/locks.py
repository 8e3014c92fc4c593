"""A lease-based lock in a shared directory that prevents concurrent runs of a job."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from marketlake.sources.folders import Folder

LEASE_SECONDS = 300.0

_RELEASED_SUFFIX = ".released"


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, path: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Acquire and hold the lease at `path`, or raise `AlreadyRunningError`.

    Each run creates a sequentially numbered lease file. A new lease can be acquired once the
    previous one is released or has not been renewed for `lease_seconds`, so a killed run needs no
    manual cleanup.
    """
    folder = Folder(spark, path)
    lease_file = _acquire_lease(folder, spark.sparkContext.applicationId, lease_seconds)
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 5):
            folder.touch(lease_file)

    threading.Thread(target=renew_lease, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()
        folder.create_text(lease_file + _RELEASED_SUFFIX, "")


def _acquire_lease(folder: Folder, holder_id: str, lease_seconds: float) -> str:
    latest_file = folder.last_name() or f"0{_RELEASED_SUFFIX}"
    if (
        not latest_file.endswith(_RELEASED_SUFFIX)
        and folder.age_seconds(latest_file) < lease_seconds
    ):
        raise AlreadyRunningError(
            f"{folder.path} is held by {folder.read_text(latest_file)}."
        )
    lease_file = f"{int(latest_file.removesuffix(_RELEASED_SUFFIX)) + 1:08d}"
    try:
        folder.create_text(lease_file, holder_id)
    except FileExistsError as error:
        raise AlreadyRunningError(
            f"Another run has just taken {folder.path}."
        ) from error
    return lease_file
