"""A folder of model versions published all at once.

A load writes every table of a version into its own attempt folder; readers only ever see a
version through a manifest, written last, naming the folder of each table.  A load that stops
half way therefore publishes nothing, and a rerun over the same inputs finds its attempt
folder again and reuses every table that finished (a table is finished when Spark wrote its
``_SUCCESS`` marker).  Files are never deleted or overwritten: a rerun writes an unfinished
table into a new folder, and a newer manifest supersedes an older one.

Layout below the store folder::

    attempts/<fingerprint>/<table>__<write id>/   Parquet files of one table
    manifests/<publish time>-<fingerprint>.json  {"tables": {table: [folder, ...]}, "largest": {column: id}, ...}

A table is the union of its folders, so an append adds folders and publishes a new manifest
that lists them after the earlier ones; nothing already written is touched.  The manifest also has
the largest id given out so far in every numbered column, so an append need not look for it.

File-system calls go through Hadoop's FileSystem API, so the store works on HDFS and object
stores as well as on local disk.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cesta.schema import NUMBERED
from cesta.session import at_once


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name, then rename it into place."""
    fs, final = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write_part(df: DataFrame, path: str, numbered: str | None) -> dict[str, int]:
    """Write one part of a table; returns the largest id in its ``numbered`` column, seen on the way."""
    if numbered not in df.columns:
        df.write.mode("errorifexists").parquet(path)
        return {}
    seen = Observation()
    df.observe(seen, F.max(numbered).alias("largest")).write.mode("errorifexists").parquet(path)
    return {numbered: seen.get["largest"] or 0}


def _largest(found: list[dict[str, int]]) -> dict[str, int]:
    return {column: max(f.get(column, 0) for f in found) for column in {c for f in found for c in f}}


class ModelStore:
    """Versioned, all-or-nothing storage of a set of tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def attempt_folder(self, fingerprint: str) -> str:
        return f"{self.root}/attempts/{fingerprint}"

    def finished_tables(self, fingerprint: str) -> dict[str, str]:
        """Tables of an attempt that finished writing: name -> folder."""
        folder = self.attempt_folder(fingerprint)
        done: dict[str, str] = {}
        for entry in list_names(self.spark, folder):
            if "__" not in entry:
                continue
            name = entry.rsplit("__", 1)[0]
            path = f"{folder}/{entry}"
            if name not in done and path_exists(self.spark, f"{path}/_SUCCESS"):
                done[name] = path
        return done

    def unfinished_attempt(self, fingerprint: str) -> bool:
        """True when an attempt with these inputs wrote something but was never published."""
        started = bool(list_names(self.spark, self.attempt_folder(fingerprint)))
        published = any(
            m.endswith(f"-{fingerprint}.json") for m in list_names(self.spark, f"{self.root}/manifests")
        )
        return started and not published

    def write(
        self,
        tables: Mapping[str, DataFrame],
        fingerprint: str,
        on_table_written: Callable[[str, str], None] | None = None,
    ) -> dict[str, list[str]]:
        """Write every table of the version, then publish its manifest.

        Tables are written together, or one by one if ``on_table_written`` is to hear of each.
        """
        folder = self.attempt_folder(fingerprint)
        # tables of a published version are written anew; only a stopped attempt is continued
        done = self.finished_tables(fingerprint) if self.unfinished_attempt(fingerprint) else {}
        paths = {
            name: [done.get(name) or f"{folder}/{name}__{uuid.uuid4().hex[:12]}"] for name in tables
        }
        jobs = {name: partial(_write_part, tables[name], paths[name][0], NUMBERED.get(name))
                for name in tables if name not in done}
        largest = [self._scan_largest(name, paths[name]) for name in done if name in NUMBERED]
        if on_table_written is None:
            largest += at_once(self.spark, jobs.values())
        else:
            for name, job in jobs.items():
                largest.append(job())
                on_table_written(name, paths[name][0])
        self._publish(fingerprint, paths, _largest(largest))
        return paths

    def _scan_largest(self, name: str, parts: list[str]) -> dict[str, int]:
        column = NUMBERED[name]
        return {column: read_parts(self.spark, parts).agg(F.max(column)).first()[0] or 0}

    def _publish(self, fingerprint: str, paths: dict[str, list[str]], largest: dict[str, int]) -> None:
        """Write a manifest whose name sorts after every earlier one."""
        earlier = [m for m in list_names(self.spark, f"{self.root}/manifests") if m.endswith(".json")]
        last = int(earlier[-1].split("-", 1)[0]) if earlier else 0
        stamp = max(int(time.time() * 1000), last + 1)
        manifest = {"fingerprint": fingerprint, "published_ms": stamp, "tables": paths, "largest": largest}
        _write_text(
            self.spark, f"{self.root}/manifests/{stamp:015d}-{fingerprint}.json",
            json.dumps(manifest),
        )

    def append(
        self,
        base: dict[str, list[str]],
        additions: Mapping[str, DataFrame],
        fingerprint: str,
    ) -> dict[str, list[str]]:
        """Write new parts for some tables and publish base + parts as a new version."""
        folder = f"{self.root}/appends/{uuid.uuid4().hex}"
        paths = {name: list(parts) for name, parts in base.items()}
        added = at_once(self.spark, [
            partial(_write_part, df, f"{folder}/{name}", NUMBERED.get(name)) for name, df in additions.items()
        ])
        for name in additions:
            paths.setdefault(name, []).append(f"{folder}/{name}")
        self._publish(fingerprint, paths, _largest([self.largest_ids(base), *added]))
        return paths

    def rewrite(
        self,
        base: dict[str, list[str]],
        changed: Mapping[str, Mapping[str, DataFrame | None]],
        fingerprint: str,
        then: Mapping[str, Callable[[dict[str, list[str]]], Mapping[str, DataFrame | None]]] | None = None,
    ) -> dict[str, list[str]]:
        """Publish ``base`` with some parts replaced by new ones, or left out if they are None.

        ``changed`` has the new content by table and by the folder of the part.  ``then`` names tables
        whose new content is worked out from what was written for the others.  The old parts stay for
        readers of earlier versions.
        """
        folder = f"{self.root}/appends/{uuid.uuid4().hex}"
        paths = {name: list(parts) for name, parts in base.items()}

        def replace(changed: Mapping[str, Mapping[str, DataFrame | None]]) -> None:
            jobs = []
            for name, parts in changed.items():
                kept = []
                for place, old in enumerate(paths[name]):
                    new = parts.get(old, old)
                    if isinstance(new, DataFrame):
                        jobs.append(partial(_write_part, new, f"{folder}/{name}-{place}", None))
                        new = f"{folder}/{name}-{place}"
                    if new is not None:
                        kept.append(new)
                paths[name] = kept
            at_once(self.spark, jobs)

        replace(changed)
        for name, content in (then or {}).items():
            replace({name: content(paths)})
        self._publish(fingerprint, paths, self.largest_ids(base))
        return paths

    def _manifests(self) -> list[str]:
        """Manifest files, the latest first."""
        return [m for m in reversed(list_names(self.spark, f"{self.root}/manifests")) if m.endswith(".json")]

    def _manifest(self, name: str) -> dict:
        return json.loads(_read_text(self.spark, f"{self.root}/manifests/{name}"))

    def largest_ids(self, version: dict[str, list[str]]) -> dict[str, int]:
        """The largest id given out in each numbered column up to a published version."""
        for manifest in map(self._manifest, self._manifests()):
            if manifest["tables"] == version and "largest" in manifest:
                return manifest["largest"]
        return _largest([self._scan_largest(name, version[name]) for name in NUMBERED if name in version])

    def published(self, fingerprint: str) -> dict[str, list[str]] | None:
        """Folders of the latest published version with this fingerprint, if any."""
        names = [m for m in self._manifests() if m.endswith(f"-{fingerprint}.json")]
        return self._manifest(names[0])["tables"] if names else None

    def current(self) -> dict[str, list[str]] | None:
        """Folders of the latest published version, or None when nothing was published."""
        manifests = self._manifests()
        return self._manifest(manifests[0])["tables"] if manifests else None

    def read(self) -> dict[str, DataFrame]:
        paths = self.current()
        if paths is None:
            raise FileNotFoundError(f"no published version in {self.root}")
        return {name: read_parts(self.spark, parts) for name, parts in paths.items()}


def input_fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A short id of input files (names, sizes, modification times) plus any parameters."""
    import hashlib

    h = hashlib.sha256(extra.encode("utf-8"))
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode("utf-8"))
    return h.hexdigest()[:20]


def read_parts(spark: SparkSession, parts: list[str]) -> DataFrame:
    """One table stored as several Parquet parts (a load plus appends), read as one frame.

    All parts of a table have the columns of the first, so only its footer is read for them.
    """
    return spark.read.schema(spark.read.parquet(parts[0]).schema).parquet(*parts)
