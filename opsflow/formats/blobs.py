"""Whole files on shared storage, as tasks list, write and read them."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


class BlobStore:
    """The storage that holds `folder`, a path with its scheme such as `hdfs://host/out`."""

    def __init__(self, folder: str):
        scheme, host, path = re.fullmatch(
            r"([\w+.-]+):(?://([^/]*))?(.*)", folder
        ).groups("")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            self._folder = path
        else:
            scheme = "s3" if scheme in ("s3a", "s3n") else scheme
            self._system, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
            self._folder = root.rstrip("/") + path

    def create(self) -> None:
        """Make the folder, unless it exists."""
        self._system.create_dir(self._folder)

    def entries(self, subfolder: str) -> Iterator[tuple[str, bool, int | None]]:
        """All that lies directly in `subfolder`, as (path, is a folder, time in nanoseconds)."""
        selector = fs.FileSelector(
            posixpath.join(self._folder, subfolder), allow_not_found=True
        )
        for entry in self._system.get_file_info(selector):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield posixpath.join(
                    subfolder, entry.base_name
                ), not entry.is_file, entry.mtime_ns

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Publish a file by renaming it, so a lost or repeated task never leaves half of one."""
        target = f"{self._folder}/{name}"
        parent = posixpath.dirname(target)
        unfinished = f"{parent}/.{uuid.uuid4().hex}.tmp"
        self._system.create_dir(parent)
        with self._system.open_output_stream(unfinished) as stream:
            yield stream
        self._system.move(unfinished, target)

    def read(self, name: str) -> bytes:
        with self._system.open_input_file(f"{self._folder}/{name}") as stream:
            return stream.read()
