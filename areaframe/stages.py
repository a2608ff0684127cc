"""Written stages: each intermediate table is stored once and read back.

Reading a stage back from shared storage cuts the lineage, so a lost executor
recomputes at most the current stage, and later jobs in the same session reuse
the stored table instead of rebuilding it.  Stages are written under a
temporary name and renamed into place, so a reader never sees a partial table.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from areaframe.session import checkpoint_root, run_dir, run_id

_DONE: dict[tuple[str, str, str], tuple[str, str]] = {}
_RESUME = {"on": False}
_CODE_DIGEST: list[str] = []
#: Fingerprints of input folders, kept while the outermost stage is built.
_LISTED: dict[str, str] = {}


def _code_digest() -> str:
    """Digest of the package's source, so stored stages from other code are never reused."""
    if not _CODE_DIGEST:
        h = hashlib.sha1()
        root = os.path.dirname(os.path.abspath(__file__))
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(folder, name), "rb") as f:
                        h.update(f.read())
        _CODE_DIGEST.append(h.hexdigest())
    return _CODE_DIGEST[0]


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Digest of every input file's path, size and modification time, and of the code."""
    fs, root = _fs(spark, tables_dir)
    files = fs.listFiles(root, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    h = hashlib.sha1(("\n".join(sorted(entries)) + _code_digest()).encode())
    return h.hexdigest()


@contextlib.contextmanager
def resumable():
    """Within this block, stages already stored for the same inputs and code are reused,
    so a job restarted after a stop picks up where it left off."""
    before = _RESUME["on"]
    _RESUME["on"] = True
    try:
        yield
    finally:
        _RESUME["on"] = before


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, which appears whole or not at all."""
    def write(tmp: str) -> None:
        fs, p = _fs(spark, tmp)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    write_atomically(spark, path, write)


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    Partition numbers and other values that a repeated task might give anew stay as written, and a
    lost executor sends no job back beyond the files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/areaframe/settled/{run_id(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system named, so tasks write where the driver's session would."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


_WRITTEN: set[str] = set()


def replace_path(spark: SparkSession, tmp_path: str, final_path: str) -> None:
    """Move a finished temporary output to its final name.

    An existing output is replaced only when this run wrote it; anything else
    at the final name is left alone and the move is refused.
    """
    fs, final = _fs(spark, final_path)
    _, tmp = _fs(spark, tmp_path)
    if fs.exists(final):
        if final_path not in _WRITTEN:
            raise FileExistsError(f"{final_path} exists and was not written by this run")
        fs.delete(final, True)
    parent = final.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(tmp, final):
        raise OSError(f"could not move {tmp_path} to {final_path}")
    _WRITTEN.add(final_path)


def write_atomically(spark: SparkSession, final_path: str, write: Callable[[str], None]) -> str:
    """Run ``write(tmp_path)`` and publish the result under ``final_path``."""
    tmp_path = f"{final_path}.tmp-{uuid.uuid4().hex}"
    write(tmp_path)
    replace_path(spark, tmp_path, final_path)
    return final_path


@contextlib.contextmanager
def listed_once(spark: SparkSession, tables_dir: str):
    """The fingerprint of the inputs, listed once for all stages that are built within this block.

    A folder of many files takes long to list, and all stages of one run should see the same files.
    """
    outermost = tables_dir not in _LISTED
    if outermost:
        _LISTED[tables_dir] = input_fingerprint(spark, tables_dir)
    try:
        yield _LISTED[tables_dir]
    finally:
        if outermost:
            del _LISTED[tables_dir]


def stage(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build, store and read back the stage ``name`` for the inputs in ``tables_dir``.

    A stored stage is used again only while the input files are those it was built from. Stages
    that ``build`` calls for share one listing of the inputs.
    """
    with listed_once(spark, tables_dir) as inputs:
        return _stage(spark, tables_dir, name, build, inputs)


def _stage(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame], inputs: str) -> DataFrame:
    key = (spark.sparkContext.applicationId, tables_dir, name)
    path, built_from = _DONE.get(key, (None, None))
    if built_from != inputs:
        path = _stored_stage(spark, tables_dir, name, inputs) if _RESUME["on"] else None
    if path is None or not path_exists(spark, path):
        path = f"{run_dir(spark, tables_dir)}/stages/{run_id(spark)}/{name}-{inputs[:12]}"
        df = build()
        write_atomically(spark, path, lambda tmp: df.write.mode("overwrite").parquet(tmp))
        write_text(spark, f"{path}.fingerprint", inputs)
    _DONE[key] = (path, inputs)
    return spark.read.parquet(path)


def _stored_stage(spark: SparkSession, tables_dir: str, name: str, want: str) -> str | None:
    """A complete stage ``name`` from any run whose fingerprint matches the current inputs and code."""
    fs, root = _fs(spark, f"{run_dir(spark, tables_dir)}/stages")
    if not fs.exists(root):
        return None
    runs = sorted((st.getModificationTime(), st.getPath().toString()) for st in fs.listStatus(root) if st.isDirectory())
    for _, run in reversed(runs):
        candidate = f"{run}/{name}-{want[:12]}"
        if read_text(spark, f"{candidate}.fingerprint") == want and path_exists(spark, candidate):
            return candidate
    return None


def forget_stages() -> None:
    """Drop the record of stored stages so the next job rebuilds them."""
    _DONE.clear()
