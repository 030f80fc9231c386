"""Files read by byte range, wherever they are stored.

Spark's own readers hand a binary file to one task as one row. Large rasters are read through Arrow's file
systems instead, which fetch any range of a local, HDFS or object-store file.
"""

from __future__ import annotations

from fnmatch import fnmatch

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def matching_files(path: str) -> list[tuple[str, int]]:
    """(URI, bytes) of the files directly in a folder whose names match the last part of `path`, by name.

    Hidden files, which start with a dot or an underscore, are left out.
    """
    folder, pattern = path.rsplit("/", 1)
    system, at = file_system(folder)
    found = system.get_file_info(fs.FileSelector(at, allow_not_found=True))
    return sorted(
        (f"{folder}/{f.base_name}", f.size)
        for f in found
        if f.type == fs.FileType.File and fnmatch(f.base_name, pattern) and f.base_name[0] not in "._"
    )


def byte_ranges(files: list[tuple[str, int]], tasks: int, most: int) -> list[list[tuple[str, int, int]]]:
    """Deals files to tasks as (file, start, end), cutting large files and putting small ones together.

    A task gets about an equal share of all bytes, but not more than `most`.
    """
    share = max(min(most, -(-sum(size for _, size in files) // max(tasks, 1))), 1)
    out, room = [[]], share
    for path, size in files:
        start = 0
        while start < size:
            if not room:
                out.append([])
                room = share
            end = min(size, start + room)
            out[-1].append((path, start, end))
            room -= end - start
            start = end
    return [ranges for ranges in out if ranges]
