import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hirelake.sources import store as store_module
from hirelake.sources.store import ConcurrentCommitError
from tests.support import assert_rows, create_df


def make_key_value_df(spark, *rows):
    return create_df(spark, "k int, v string", rows)


def test_changes_are_not_visible_before_commit(spark, store):
    draft = store.draft()
    draft.replace("a", make_key_value_df(spark, (1, "x")))
    draft.replace("b", make_key_value_df(spark))
    draft.marks["offset"] = 7
    assert_rows(draft.read("a"), [(1, "x")])
    with pytest.raises(LookupError):
        store.read("a")

    draft.commit()
    assert_rows(store.read("a"), [(1, "x")])
    assert store.read("b").columns == ["k", "v"]
    assert store.draft().marks == {"offset": 7}


def test_failed_write_leaves_table_unchanged(spark, store):
    store.publish("a", make_key_value_df(spark, (1, "x")))
    with pytest.raises(Exception, match="disk on fire"):
        store.publish(
            "a", spark.range(3).selectExpr("int(raise_error('disk on fire')) AS k")
        )
    assert_rows(store.read("a"), [(1, "x")])


def test_concurrent_commit_is_rejected(spark, store):
    stale_draft = store.draft()
    stale_draft.replace("a", make_key_value_df(spark, (1, "slow")))
    store.publish("a", make_key_value_df(spark, (1, "fast")))
    with pytest.raises(ConcurrentCommitError):
        stale_draft.commit()
    assert_rows(store.read("a"), [(1, "fast")])


def test_version_increments_on_each_commit(store):
    for expected in range(10):
        assert store.version() == expected
        store.draft().commit()


def test_earlier_versions_stay_readable_and_are_listed_as_unused(spark, store):
    original_df = store.publish("a", make_key_value_df(spark, (1, "old")))
    store.publish("a", original_df.withColumn("v", F.lit("new")))
    assert_rows(store.draft(version=1).read("a"), [(1, "old")])
    (unused_folder,) = store.unused_folders()
    assert Path(unused_folder).name == Path(original_df.inputFiles()[0]).parent.name


@pytest.mark.parametrize("bucket_by", [None, "k"])
@pytest.mark.parametrize("share", [0.0, 100.0], ids=["into the base", "into one patch"])
def test_upserts_and_deletes_are_preserved_across_compactions(
    spark, store, monkeypatch, share, bucket_by
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    monkeypatch.setattr(store_module, "MAX_PATCH_SHARE", share)
    rng, expected, draft = random.Random(1), {}, store.draft()
    for step in range(8):
        patch = [
            (key, f"v{step}", rng.random() < 0.3) for key in rng.sample(range(6), 3)
        ]
        patch_df = create_df(spark, "k int, v string, withdrawn boolean", patch)
        draft.upsert("a", patch_df, ["k"], bucket_by)
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in patch
        }
        if step % 3 == 1:
            draft.commit()
        assert_rows(draft.read("a"), [item for item in expected.items() if item[1]])
        assert len(draft.folders()) <= 3


def test_upsert_does_not_rewrite_base_files(spark, store):
    base_files = store.publish(
        "a", make_key_value_df(spark, (1, "x"), (2, "y"))
    ).inputFiles()
    draft = store.draft()
    draft.upsert("a", make_key_value_df(spark, (2, "z")), key=["k"])
    files = set(draft.read("a").inputFiles())
    assert (
        set(base_files) < files
        and spark.read.parquet(*files - set(base_files)).count() == 1
    )


def test_discarded_changes_are_not_committed(spark, store):
    store.publish("a", make_key_value_df(spark, (1, "live")))
    draft = store.draft()
    for name in ("a", "b", "log"):
        draft.append(name, make_key_value_df(spark, (2, "candidate")))
    draft.discard("a", "b")
    draft.commit()
    assert store.draft().names() == ["a", "log"]
    assert_rows(store.read("a"), [(1, "live")])
