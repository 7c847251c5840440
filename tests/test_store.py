"""The versioned model store: all-or-nothing publish, resume, append-only parts."""

from __future__ import annotations

import pytest

from cesta.sources.store import ModelStore, read_parts


class Stop(RuntimeError):
    pass


def test_stopped_write_publishes_nothing_and_rerun_reuses_tables(spark, tmp_out):
    store = ModelStore(spark, f"{tmp_out}/store")
    tables = {f"t{i}": spark.range(i * 10, i * 10 + 5) for i in range(4)}
    written = []

    def stop_after_two(name, path):
        written.append(path)
        if len(written) == 2:
            raise Stop()

    with pytest.raises(Stop):
        store.write(tables, "v1", stop_after_two)
    assert store.current() is None
    assert store.unfinished_attempt("v1")
    paths = store.write(tables, "v1")
    assert paths["t0"] == [written[0]] and paths["t1"] == [written[1]]
    assert not store.unfinished_attempt("v1")
    got = store.read()
    assert sorted(r.id for r in got["t3"].collect()) == [30, 31, 32, 33, 34]


def test_append_adds_parts_and_keeps_earlier_versions(spark, tmp_out):
    store = ModelStore(spark, f"{tmp_out}/store2")
    base = store.write({"a": spark.range(3)}, "v1")
    grown = store.append(base, {"a": spark.range(3, 5)}, "v2")
    assert len(grown["a"]) == 2
    assert sorted(r.id for r in read_parts(spark, grown["a"]).collect()) == [0, 1, 2, 3, 4]
    assert store.published("v1") == base
    assert store.current() == grown


def test_parts_keep_their_types_and_a_rerun_writes_anew(spark, tmp_out):
    from pyspark.sql import functions as F

    store = ModelStore(spark, f"{tmp_out}/store3")
    first = spark.range(4).withColumn("k", F.col("id") % 2)
    base = store.write({"p": first}, "v1")
    grown = store.append(base, {"p": spark.range(4, 6).withColumn("k", F.lit(1).cast("long"))}, "v2")
    read = read_parts(spark, grown["p"])
    assert dict(read.dtypes) == {"id": "bigint", "k": "bigint"}
    assert sorted(map(tuple, read.collect())) == [(0, 0), (1, 1), (2, 0), (3, 1), (4, 1), (5, 1)]
    again = store.write({"p": first.limit(1)}, "v1")
    assert again != base and store.current() == again and read_parts(spark, again["p"]).count() == 1
