"""Tables whose parts are replaced by writing new files and then switching a small list of them.

Nothing that is in use is overwritten or removed: a reader sees the state before a
change or after it, and a change that stopped half-way leaves no trace.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.plans.paths import path_exists, read_text, write_parquet, write_text


@dataclass
class State:
    """What a table consists of: the folder of each part, and what has been applied to it."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    applied: dict[str, list[str]] = field(default_factory=dict)  # input -> the parts it touched


class PartedTable:
    """A table in ``folder`` whose rows belong to parts, named by the text column ``part_column``.

    Meant for few parts, such as the months of a report, as their list is read by one machine.
    """

    def __init__(self, spark: SparkSession, folder: str, part_column: str):
        self.spark, self.folder, self.part_column = spark, folder.rstrip("/"), part_column

    def _list(self, number: int) -> str:
        return f"{self.folder}/state-{number:06d}.json"

    def state(self) -> State:
        number = 0
        while path_exists(self.spark, self._list(number + 1)):
            number += 1
        return State(number, **json.loads(read_text(self.spark, self._list(number)))) if number else State()

    def replace(self, rows: DataFrame, parts: list[str], source: str) -> None:
        """Make ``rows`` the content of ``parts``, in one step for readers; ``source`` names what they come from.

        Changes must come one at a time.
        """
        state = self.state()
        path = f"{self.folder}/rows-{uuid.uuid4().hex}"
        write_parquet(rows.where(F.col(self.part_column).isin(parts)), path)
        new = {"parts": state.parts | dict.fromkeys(parts, path), "applied": state.applied | {source: parts}}
        write_text(self.spark, self._list(state.number + 1), json.dumps(new))

    def read(self) -> DataFrame:
        parts: dict[str, list[str]] = {}
        for part, path in self.state().parts.items():
            parts.setdefault(path, []).append(part)
        frames = [self.spark.read.parquet(path).where(F.col(self.part_column).isin(names)) for path, names in parts.items()]
        if not frames:
            raise ValueError(f"nothing has been written to {self.folder}")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


class PublishedFolder:
    """A table that each run writes anew: readers use the version that was published last."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _published(self) -> list[str]:
        paths = []
        while path_exists(self.spark, f"{self.folder}/published-{len(paths) + 1:06d}"):
            paths.append(read_text(self.spark, f"{self.folder}/published-{len(paths) + 1:06d}"))
        return paths

    def next_path(self) -> str:
        """A new folder for the next version."""
        return f"{self.folder}/version-{uuid.uuid4().hex}"

    def publish(self, path: str) -> None:
        """Let readers use the complete table in ``path``."""
        write_text(self.spark, f"{self.folder}/published-{len(self._published()) + 1:06d}", path)

    def current(self) -> str | None:
        return next(reversed(self._published()), None)
