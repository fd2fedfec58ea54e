"""Small file-system steps that Spark's readers and writers do not cover.

Existence checks, tables that are complete or not there, and deletion of
folders a run created itself. They go through ``pyarrow.fs``, which understands local
paths, ``file:`` URIs, HDFS and S3, and they work the same on the driver and
inside executor tasks.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

from pyarrow import fs as pafs

MANIFEST = "_manifest.json"


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path inside it for a path or URI."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        path = parsed.path if parsed.scheme == "file" else uri
        return pafs.LocalFileSystem(), path
    if parsed.scheme in ("s3a", "s3n"):  # Hadoop's names for S3
        uri = uri.replace(parsed.scheme, "s3", 1)
    filesystem, path = pafs.FileSystem.from_uri(uri)
    return filesystem, path


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def exists(uri: str) -> bool:
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


class IncompleteTargetError(RuntimeError):
    """An earlier write of a target folder stopped before it was complete."""


def data_folder(uri: str) -> str | None:
    """The folder with the data of the table at ``uri``, or None if the table is not complete.

    A table's files lie in a folder of its own below ``uri``. A manifest
    names that folder. It is written last, in one piece, so no folder is ever
    renamed, which object stores cannot do.
    """
    filesystem, path = resolve(join(uri, MANIFEST))
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(path) as source:
        try:
            return join(uri, json.loads(source.read())["folder"])
        except ValueError:  # cut off while it was written
            return None


def write_state(uri: str) -> str:
    """'absent', 'complete', or raise if an earlier write of ``uri`` was killed or is still going on."""
    if data_folder(uri):
        return "complete"
    filesystem, path = resolve(uri)
    if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
        left = [i.base_name for i in filesystem.get_file_info(pafs.FileSelector(path))]
        if left:
            raise IncompleteTargetError(
                f"{uri} is not complete: an earlier write stopped, or another is still going on. "
                f"Inspect {', '.join(sorted(left))} in it and remove it before writing again."
            )
    return "absent"


def write_once(uri: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder for the table at ``uri``, unless that is complete; 'written' or 'skipped'.

    If ``write`` fails, its folder is removed. If the process is killed, the
    folder stays without a manifest, and ``write_state`` names it.
    """
    if write_state(uri) == "complete":
        return "skipped"
    folder, found = f"data-{new_token()}", exists(uri)
    target = join(uri, folder)
    try:
        write(target)
    except BaseException:
        delete_created_dir(target)
        if not found and write_state(uri) == "absent":  # this call made the empty folder
            delete_created_dir(uri)
        raise
    filesystem, path = resolve(target)
    parts = [i for i in filesystem.get_file_info(pafs.FileSelector(path)) if not i.base_name.startswith(("_", "."))]
    manifest = {"folder": folder, "files": len(parts), "bytes": sum(i.size or 0 for i in parts)}
    filesystem, path = resolve(join(uri, MANIFEST))
    with filesystem.open_output_stream(path) as out:
        out.write(json.dumps(manifest).encode())
    return "written"


def make_dirs(uri: str) -> None:
    filesystem, path = resolve(uri)
    filesystem.create_dir(path, recursive=True)


def delete_created_dir(uri: str) -> None:
    """Delete a folder that the calling run created itself; nothing else."""
    filesystem, path = resolve(uri)
    if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
        filesystem.delete_dir(path)


def list_dirs(uri: str) -> list[str]:
    """Names of the sub-folders of ``uri`` (empty when it does not exist)."""
    filesystem, path = resolve(uri)
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        return []
    infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)


def new_token() -> str:
    """A unique name part for folders a run creates."""
    return uuid.uuid4().hex
