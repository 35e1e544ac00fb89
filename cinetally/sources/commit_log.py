"""A table's commit log, stored as empty marker files whose names encode the commit metadata.

Markers are grouped into numbered pages, and a second marker indexes each commit by label. This avoids
listing the full history to look up the latest version or a label.
"""

from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from cinetally.sources import files

FULL = "full"
CHANGES = "changes"
ALL_CHANGES = "all-changes"
COMMITS_PER_PAGE = 64


class Commit(NamedTuple):
    """Commit metadata. ``base`` is the version of the underlying full snapshot; ``buckets`` is the bucket count."""

    version: int
    base: int
    buckets: int
    kind: str
    attempt: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.version:010d}.{self.base}.{self.buckets}.{self.kind}.{self.attempt}.{self.label}"


@dataclass(frozen=True)
class CommitLog:
    spark: SparkSession
    path: str

    def append(self, commit: Commit) -> None:
        """Record a commit. The page marker finalizes it; a label marker without a page marker is ignored."""
        files.create_marker(
            self.spark, f"{self.path}/labels/{commit.label}/{commit.name}"
        )
        files.create_marker(
            self.spark,
            f"{self.path}/commits/{commit.version // COMMITS_PER_PAGE}/{commit.name}",
        )

    def labelled(self, label: str) -> Commit | None:
        attempts = self._listed(f"labels/{label}")
        return next(
            (
                commit
                for commit in attempts
                if commit in self.between(commit.version, commit.version)
            ),
            None,
        )

    def latest(self) -> Commit | None:
        upper = 1
        while self._page(upper):
            upper *= 2
        first_empty = bisect_left(
            range(upper), True, lo=upper // 2 + 1, key=lambda page: not self._page(page)
        )
        return max(self._page(first_empty - 1), default=None)

    def between(self, min_version: int, max_version: int) -> list[Commit]:
        pages = range(
            min_version // COMMITS_PER_PAGE, max_version // COMMITS_PER_PAGE + 1
        )
        return [
            commit
            for page in pages
            for commit in self._page(page)
            if min_version <= commit.version <= max_version
        ]

    def live_at(self, commit: Commit) -> list[Commit]:
        """Return the active commits as of ``commit``: the base snapshot and the deltas not superseded by compaction."""
        history = []
        for page in reversed(range(commit.version // COMMITS_PER_PAGE + 1)):
            history[:0] = [
                entry for entry in self._page(page) if entry.version <= commit.version
            ]
            if compactions := [entry for entry in history if entry.kind != CHANGES]:
                return sorted(
                    {
                        *self.between(commit.base, commit.base),
                        *history[history.index(compactions[-1]) :],
                    }
                )
        raise LookupError(f"{self.path} has lost the marker of its first commit")

    def _page(self, page_number: int) -> list[Commit]:
        return self._listed(f"commits/{page_number}")

    def _listed(self, folder: str) -> list[Commit]:
        markers = (
            name.split(".", 5)
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
        )
        return [Commit(*map(int, fields[:3]), *fields[3:]) for fields in markers]
