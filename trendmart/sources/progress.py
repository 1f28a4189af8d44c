"""Durable tracking of finished steps, so an interrupted job can resume."""

from trendmart.storage import StoragePath

_FINISHED_MARKER = "finished"


class ProgressTracker:
    """Tracks each step in a marker file. A missing or partially written marker means unfinished."""

    def __init__(self, folder: StoragePath):
        self._folder = folder

    def is_finished(self, step: str) -> bool:
        marker = self._folder / step
        return marker.exists() and marker.read_text() == _FINISHED_MARKER

    def finish(self, step: str) -> None:
        (self._folder / step).write_text(_FINISHED_MARKER)

    def reopen(self, step: str) -> None:
        """Mark a finished step as needing to run again."""
        if self.is_finished(step):
            (self._folder / step).write_text("")

    def reopen_all(self) -> None:
        for step in self._folder.child_names():
            self.reopen(step)
