"""Key ranges for loads that run at the same time.

A table's sequence is a folder of numbered claims. Each holds the first key that is
still free after it. To draw keys, a load writes the next claim, which works for one
load only: the file must not exist yet. The others see it and try the number after.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file, complete at once; False if there is one already."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    draft = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs.mkdirs(hadoop(draft).getParent())
    if fs.getScheme() == "file":  # where renaming would replace an existing file
        own, target = (unquote(urlparse(p).path) for p in (draft, path))
        with open(own, "x", encoding="utf-8") as out:
            out.write(text)
        try:
            os.link(own, target)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(own)
    out = fs.create(hadoop(draft), False)
    out.write(text.encode())
    out.close()
    if fs.rename(hadoop(draft), hadoop(path)):
        return True
    fs.delete(hadoop(draft), False)
    return False


def claims(spark: SparkSession, folder: str) -> list[str]:
    """Names of the claims made so far, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n for n in names if n.isdigit())


def reserve_keys(spark: SparkSession, folder: str, count: int, start: int) -> int:
    """Draw ``count`` consecutive keys, none below ``start``; returns the first.

    No other call on the same ``folder`` gets any of them, also from another session.
    """
    while True:
        made = claims(spark, folder)
        free = int(spark.read.text(f"{folder}/{made[-1]}").first()[0]) if made else start
        first = max(free, start)
        if create_new(spark, f"{folder}/{int(made[-1]) + 1 if made else 1:012d}", str(first + count)):
            return first
