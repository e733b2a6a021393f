"""Files of custom formats on the storage that driver and executors share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs as pafs


def store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder or file URI such as file:/x, hdfs://... or s3://..."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file" and not rest.startswith("//"):
        uri = f"file://{rest}"
    return pafs.FileSystem.from_uri(uri)


def attempt_file(folder: str, stem: str, suffix: str) -> str:
    """A file name that no other task attempt uses.

    Attempts that fail or lose a race leave files behind that no manifest
    names, so readers never see them.
    """
    return f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"


def open_output(uri: str):
    fs, path = store(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(path, compression=None)


def open_input(uri: str) -> pa.NativeFile:
    """Random access; memory-mapped where the storage is a local or mounted path."""
    fs, path = store(uri)
    return pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path)
