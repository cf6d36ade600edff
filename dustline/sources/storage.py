"""Byte-level access to shared storage from tasks, for formats that Spark has no writer for.

A job opens the folder it works in by URI; pyarrow picks the file system. Hadoop's
own scheme names for object stores are translated to pyarrow's.
"""

from __future__ import annotations

from pyarrow import fs

#: Hadoop's URI schemes and the names pyarrow knows the same stores by.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute local path."""
    scheme, colon, rest = uri.partition(":")
    if colon and scheme in SCHEMES:
        uri = f"{SCHEMES[scheme]}:{rest}"
    return fs.FileSystem.from_uri(uri)
