"""Results at fixed places that a rerun replaces, without a moment at which readers find half of one.

A job writes each new result to a folder beside its place, and ``put_in_place`` then swaps all of them in by renaming.
Until then the earlier results stay readable, and a swap that fails is undone.  Nothing is deleted: earlier results
move to ``_replaced`` beside their place, a name that Spark's readers skip, and whoever owns the storage clears that
folder.  Do so promptly where an earlier result holds data that had to go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def new_folder(place: str) -> str:
    """A fresh folder beside ``place`` to write the next result to."""
    parent, _, name = place.rstrip("/").rpartition("/")
    return f"{parent}/_new-{name}-{uuid.uuid4().hex[:12]}"


def put_in_place(spark: SparkSession, written: dict[str, str]) -> None:
    """Move newly written folders to their places (``place: written folder``), all of them or none.

    On HDFS and local disks a rename is atomic.  Object stores copy files instead, so readers there should wait for
    the job's end.
    """
    done: list[tuple[str, str]] = []
    try:
        for place, folder in written.items():
            parent, _, name = place.rstrip("/").rpartition("/")
            if folder_exists(spark, place):
                earlier = f"{parent}/_replaced/{name}-{uuid.uuid4().hex[:12]}"
                _make_folder(spark, f"{parent}/_replaced")
                _rename(spark, place, earlier)
                done.append((place, earlier))
            _rename(spark, folder, place)
            done.append((folder, place))
    except Exception:
        for before, after in reversed(done):
            _rename(spark, after, before)
        raise


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, which may be a store that only Spark reaches, and the path for it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is at ``path``, in whatever store it is."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _file_system(spark, path)
    fs.mkdirs(p)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _file_system(spark, source)
    if not fs.rename(p, _file_system(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
