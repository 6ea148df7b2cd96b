"""File systems as tasks open them."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The store behind a folder's path or URI, as Spark takes them, and the path in it.

    Spaces need no encoding, and ``s3a`` and ``s3n`` addresses are those of S3.
    """
    scheme, _, rest = folder.partition(":") if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", folder) else ("file", "", folder)
    if scheme == "file":
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return fs.FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}:{quote(rest, safe="/:@?=&%+,;~")}")
