"""Files that tasks write to and read from the shared folder."""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import NativeFile, fs


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/x or /x
    uri = re.sub(r"^(file:)?/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file of a unique name in `folder`.

    A task that is run again writes other files; only those named in the table
    that the successful run returns count.
    """
    store, path = _place(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(os.path.join(path, name), compression=None)


def open_stream(uri: str) -> NativeFile:
    store, path = _place(uri)
    return store.open_input_stream(path, compression=None, buffer_size=1 << 20)


def open_random(uri: str) -> NativeFile:
    store, path = _place(uri)
    return store.open_input_file(path)
