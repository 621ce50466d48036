"""Commit files to plain partitioned folders so that readers see each row once, even if a job is interrupted.

New files are written under ``_staging`` and then moved into place; replaced files are moved to
``_superseded``. Parquet readers skip both folders. Nothing is deleted, so expire both with a
lifecycle rule. Only one job may replace folders at a time, but another may append concurrently.
"""

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrameWriter

from cardsift.sources.storage import Path

FILE_PREFIX = "tx"
# Moves are slow on object stores, where they are implemented as copies.
_MAX_CONCURRENT_MOVES = 8


class ConcurrentModificationError(RuntimeError):
    """Files were added to a folder after it was read, so replacing it would lose rows."""


def new_staging_path(root: Path) -> Path:
    return root / f"_staging/{uuid.uuid4().hex}"


def remove_atomically(root: Path, name: str) -> None:
    """Hide a file or folder under ``root`` from readers by moving it to ``_superseded``."""
    (root / name).move_to(
        root / f"_superseded/{uuid.uuid4().hex}-{name.rpartition('/')[2]}"
    )


def list_data_files(folder: Path) -> list[str]:
    return folder.glob("[^_.]*")


def list_swap_backups(root: Path) -> list[str]:
    """List the folders, relative to ``root``, that an interrupted ``swap_folders`` moved out but did not replace."""
    return [
        name
        for name in root.glob("_outgoing/*")
        if (root / f"_incoming/{name.partition('/')[2]}").exists()
    ]


def recover_interrupted_swap(root: Path) -> None:
    """Roll back the swap during which ``swap_folders`` was interrupted, unless the new folder is already in place."""
    for backup_name in list_swap_backups(root):
        backup = root / backup_name
        target = root / backup_name.partition("/")[2]
        if target.exists():
            # A concurrent append has recreated the folder.
            for file in list_data_files(backup):
                (backup / file).move_to(target / file)
        else:
            backup.move_to(target)
    for leftover in root.glob("{_outgoing,_incoming}/*"):
        remove_atomically(root, leftover)


def swap_folders(
    root: Path,
    staging_path: Path,
    names: Iterable[str],
    files_read: Mapping[str, list[str]] | None = None,
) -> None:
    """Replace the named folders in ``root`` with their staged versions, removing any that have none.

    If a folder's files no longer match ``files_read``, it is left unchanged and the job fails. The check runs
    after the folder has been moved out, so it cannot race with a concurrent append.
    """
    recover_interrupted_swap(root)
    for name in names:
        current, staged = root / name, staging_path / name
        if not current.exists():
            staged.move_to(current)
            continue
        incoming = root / f"_incoming/{name}"
        outgoing = root / f"_outgoing/{name}"
        has_rows = staged.exists()
        if has_rows:
            staged.move_to(incoming)
        else:
            incoming.make_folder()
        current.move_to(outgoing)
        if current.exists() or (
            files_read and list_data_files(outgoing) != files_read[name]
        ):
            recover_interrupted_swap(root)
            raise ConcurrentModificationError(
                f"{current.location} was appended to during the run and is unchanged; run again"
            )
        if has_rows:
            incoming.move_to(current)
        else:
            remove_atomically(root, f"_incoming/{name}")
        remove_atomically(root, f"_outgoing/{name}")


def append_idempotent(root: Path, batch_name: str, writer: DataFrameWriter) -> None:
    """Append the files of a partitioned write exactly once per ``batch_name``.

    A batch is committed when its staging folder is renamed to the batch name. A replay after that only moves
    the remaining files.
    """
    committed_path = root / f"_staging/{batch_name}"
    if not committed_path.exists():
        staging_path = new_staging_path(root)
        writer.save(staging_path.location)
        staging_path.move_to(committed_path)

    def move_to_partition(file: str) -> None:
        folder, _, name = file.partition("/")
        (committed_path / file).move_to(
            root / f"{folder}/{FILE_PREFIX}-{name.partition('-')[2]}"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_to_partition, committed_path.glob("*=*/part-*")))
