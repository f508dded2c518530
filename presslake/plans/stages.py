"""Skip pipeline stages that have already completed with the same inputs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from presslake.sinks.store import TableStore

log = logging.getLogger(__name__)


def run_stage(
    store: TableStore, action: Callable[[], object], *inputs: str | int
) -> bool:
    """Run ``action`` unless the store records that it last completed with the same ``inputs``.

    Completion is recorded after the action finishes, so a job that fails in between reruns it.
    Every action must therefore be idempotent. Returns whether the action ran.
    """
    stage_name = action.__name__
    if store.snapshot().notes.get(f"stage:{stage_name}") == list(inputs):
        log.info("stage %s is up to date", stage_name)
        return False
    log.info("stage %s starts", stage_name)
    action()
    with store.transaction() as tx:
        tx.notes[f"stage:{stage_name}"] = list(inputs)
    return True
