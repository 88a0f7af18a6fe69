"""Progress tracking that lets a multi-stage job resume after its last completed stage."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import SparkSession

from tidegauge import storage

logger = logging.getLogger(__name__)

PROGRESS_FILE = "_progress.json"


class StageTracker:
    """Records completed stages in the output directory.

    Changing the input files or settings invalidates the saved progress, so every stage reruns. Each stage must
    overwrite its own outputs, because an interrupted stage is rerun from the start.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        input_paths: Iterable[str],
        settings: object,
    ) -> None:
        self._spark = spark
        self._path = storage.join(output_dir, PROGRESS_FILE)
        fingerprints = [storage.path_fingerprint(spark, path) for path in input_paths]
        self._run = hashlib.sha256(repr((fingerprints, settings)).encode()).hexdigest()
        progress = (
            json.loads(storage.read_text(spark, self._path))
            if storage.exists(spark, self._path)
            else {}
        )
        self._finished: dict[str, Any] = (
            progress["finished"] if progress.get("run") == self._run else {}
        )
        if progress and not self._finished:
            self._save()

    def run(self, stage: Callable[[], Any]) -> Any:
        """Run a stage, or reuse the result saved under its name. The returned result must be JSON-serializable."""
        stage_name = stage.__name__
        if stage_name in self._finished:
            logger.info("Stage %s has already finished", stage_name)
        else:
            self._finished[stage_name] = stage()
            self._save()
        return self._finished[stage_name]

    def _save(self) -> None:
        storage.write_text(
            self._spark,
            self._path,
            json.dumps({"run": self._run, "finished": self._finished}),
        )
