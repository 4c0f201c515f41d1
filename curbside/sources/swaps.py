"""Crash-safe replacement of a folder or some of its partitions.

New data is staged in a journal and marked as ready. Only then are the old folders moved into the
journal and the staged ones moved into place. The next writer completes any interrupted swap.
"""

import uuid
from collections.abc import Callable, Sequence

from curbside.sources.locations import Location, RotatingFolders

_READY, _DONE = ".ready", "done"
_WHOLE = "whole"
_PARTS = "parts"
_SUPERSEDED = "superseded"

# The latest swap's journal entry must be retained in case the swap is retried.
_MAX_RETAINED_SWAPS = 2


class FolderSwapper:
    """Manages swaps for one folder. Replaced data is retained unless this instance wrote it."""

    def __init__(
        self, folder: Location, journal: Location, on_change: Callable[[], None]
    ):
        self._folder = folder
        self._journal = journal
        self._on_change = on_change
        self._own_contents: dict[str, list[str]] = {}
        self._disposable = RotatingFolders(_MAX_RETAINED_SWAPS)

    def swap(
        self,
        write_fn: Callable[[Location], None],
        partitions: Sequence[str] | None,
        swap_id: str,
    ) -> None:
        """Stage with `write_fn`, then replace the folder or `partitions`, once per `swap_id`."""
        if self._journal.holds(f"{swap_id}.*/{_DONE}"):
            return
        entry = (self._journal / f"{swap_id}.{uuid.uuid4().hex}").make_owned_folder()
        try:
            write_fn(entry / (_WHOLE if partitions is None else _PARTS))
        except Exception:
            entry.remove()
            raise
        for name in partitions or ():
            (entry / _PARTS / name).make_folder()

        targets = [target for _, target in self._moves(entry)]
        is_owned = all(
            target.files() == self._own_contents.get(target.path, [])
            for target in targets
        )
        (self._journal / f"{entry.name}{_READY}").make_folder()
        self.finish()
        self._own_contents |= {target.path: target.files() for target in targets}
        if is_owned:
            self._disposable.add(entry)

    def finish(self) -> None:
        """Complete all swaps marked as ready, resuming any that were interrupted."""
        for marker in self._journal.names(f"*{_READY}"):
            entry = self._journal / marker.removesuffix(_READY)
            superseded = (entry / _SUPERSEDED).make_folder()
            for staged, target in self._moves(entry):
                if target.exists():
                    target.move_to(superseded / target.name)
                staged.move_to(target)
            self._on_change()
            (self._journal / marker).move_to(entry / _DONE)

    def _moves(self, entry: Location) -> list[tuple[Location, Location]]:
        if (entry / _WHOLE).exists():
            return [(entry / _WHOLE, self._folder)]
        staging_folder = entry / _PARTS
        return [
            (staging_folder / name, self._folder / name)
            for name in staging_folder.names("*=*")
        ]
