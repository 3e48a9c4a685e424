"""Crash-safe replacement of a table's files using a write-ahead journal."""

import json
import uuid
from collections.abc import Sequence

from hashmark.files import FileSystem


class FileSwapManager:
    """Manages the file swaps of one table, each in its own directory under ``root``.

    New files are staged there first. The moves are then journaled and applied: old files go to
    ``superseded`` and new files into the table. Nothing is deleted, and the next writer completes
    an interrupted swap by replaying the journal.
    """

    def __init__(self, fs: FileSystem, root: str):
        self._files, self._root = fs, root
        self._journal = f"{root}/pending.json"

    def new_folder(self) -> str:
        return f"{self._root}/{uuid.uuid4().hex}"

    def commit(
        self,
        swap_dir: str,
        old_paths: Sequence[str],
        staged_moves: Sequence[tuple[str, str]],
    ) -> None:
        """Archive ``old_paths`` and move each staged file to its target path."""
        archive_moves = [
            (path, f"{swap_dir}/superseded/{index}-{path.rpartition('/')[2]}")
            for index, path in enumerate(old_paths)
        ]
        self._files.write_text(
            self._journal, json.dumps([*archive_moves, *staged_moves]) + "\n"
        )
        self.finish()

    def finish(self) -> None:
        """Apply pending moves. A journal with no trailing newline is uncommitted and ignored."""
        journal = self._files.read_text(self._journal) or ""
        if journal.endswith("\n"):
            for source, target in json.loads(journal):
                if self._files.exists(source) and not self._files.exists(target):
                    self._files.move(source, target)
            self._files.write_text(self._journal, "")
