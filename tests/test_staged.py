from rollwise.sources import staged


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_append_and_tags(spark, work_dir):
    path = f"{work_dir}/t"
    assert staged.read(spark, path) is None
    staged.replace(spark.createDataFrame([(1,), (2,)], "x int"), path, tag="first")
    staged.append(spark.createDataFrame([(3,)], "x int"), path, tag="more")
    assert rows(staged.read(spark, path)) == [(1,), (2,), (3,)]
    staged.replace(spark.createDataFrame([(9,)], "x int"), path, tag="second")
    assert rows(staged.read(spark, path)) == [(9,)]
    assert staged.committed_tags(spark, path) == {"first", "more", "second"}


def test_replace_may_read_the_table_itself(spark, work_dir):
    path = f"{work_dir}/t"
    staged.replace(spark.createDataFrame([(1,)], "x int"), path)
    current = staged.read(spark, path)
    staged.replace(current.selectExpr("x + 1 AS x"), path)
    assert rows(staged.read(spark, path)) == [(2,)]


def test_uncommitted_entries_are_ignored(spark, work_dir):
    path = f"{work_dir}/t"
    staged.replace(spark.createDataFrame([(1,)], "x int"), path)
    # A write that died before its commit marker: rows without _SUCCESS.
    spark.createDataFrame([(5,)], "x int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{path}/0000000001-base-crashed-deadbeef")
    assert rows(staged.read(spark, path)) == [(1,)]
    staged.replace(spark.createDataFrame([(2,)], "x int"), path)
    assert rows(staged.read(spark, path)) == [(2,)]


def test_run_once_and_sidecars(spark, work_dir):
    path = f"{work_dir}/t"
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    staged.run_once(spark, path, "load", build)
    staged.run_once(spark, path, "load", build)
    assert len(calls) == 1
    staged.replace(spark.createDataFrame([(4,)], "x int"), path, tag="s",
                   sidecars={"done": spark.createDataFrame([(7,)], "b long")})
    assert rows(staged.read(spark, path)) == [(4,)]
    assert rows(staged.read_sidecar(spark, path, "done")) == [(7,)]


def test_patch_replaces_only_the_partitions_it_holds(spark, work_dir):
    path = f"{work_dir}/t"
    base = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "p string, x int")
    staged.replace(base, path, tag="seed", partition_by="p")
    staged.patch(spark.createDataFrame([("b", 30), ("b", 31), ("d", 5)], "p string, x int"), path, "p")
    assert rows(staged.read(spark, path)) == [(1,), (2,), (4,), (5,), (30,), (31,)]
    assert rows(staged.read(spark, path, partitions={"b"})) == [(30,), (31,)]
    staged.patch(spark.createDataFrame([("a", 10)], "p string, x int"), path, "p")
    assert rows(staged.read(spark, path)) == [(4,), (5,), (10,), (30,), (31,)]
