"""Tests for persisted tables and the order and feature stores built on them."""

import random

import pytest
from pyspark.sql import functions as F

from doorstep.plans.features import ORDER_FEATURES_SQL
from doorstep.plans.loading import MERGED_ORDERS_SQL, REFRESHED_FEATURES_SQL
from doorstep.schemas import DELIVERED_AT
from doorstep.sources.files import SharedPath
from doorstep.sources.parquet import read_feature_tables, read_table
from doorstep.sources.stored import (
    BatchTable,
    KeyedTable,
    VersionedTable,
    scratch_table,
)
from doorstep.stores.features import FeatureStore
from doorstep.stores.orders import OrderStore
from doorstep.workspace import get_shared_folder, create_small_df
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    read_rows,
    table,
)

SCHEMA = "id int, value int"


def test_keyed_table_reflects_upserts_and_deletes_at_every_version(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id", SCHEMA, max_change_sets=3)
    assert keyed_table.read().isEmpty()
    rng, snapshot, snapshots = random.Random(5), {}, []
    for _ in range(8):
        changes = {rng.randrange(12): rng.choice([None, 1, 2, 3]) for _ in range(5)}
        keyed_table.merge(
            create_small_df(spark, changes.items(), SCHEMA),
            deleted=F.col("value").isNull(),
        )
        snapshot = {
            key: value
            for key, value in (snapshot | changes).items()
            if value is not None
        }
        snapshots.append(snapshot)

    for version, expected in enumerate(snapshots):
        assert_same_rows(keyed_table.read(version), expected.items())
    assert sorted(folder.name for folder in tmp_path.glob("version=*")) == [
        "version=2",
        "version=5",
    ]


def test_retention_deletes_only_expired_versions_written_by_current_job(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "id", SCHEMA, history=2, max_change_sets=2
        )

    open_table().replace(create_small_df(spark, [(0, 0)], SCHEMA))
    keyed_table = open_table()
    for key in range(1, 7):
        keyed_table.merge(create_small_df(spark, [(key, key)], SCHEMA))

    retained_dirs = {folder.name for folder in tmp_path.iterdir()}
    assert retained_dirs == {
        "version=0",
        "version=4",
        "version=6",
        "changes=4",
        "changes=5",
        "changes=6",
    }
    assert [keyed_table.read(version).count() for version in (4, 5, 6)] == [5, 6, 7]
    with pytest.raises(PermissionError):
        SharedPath(spark, str(tmp_path / "version=0")).discard()


def test_batch_append_is_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        batch_table.append(create_small_df(spark, [(batch_id, 7)], SCHEMA), batch_id)

    assert_same_rows(batch_table.read(), [(0, 7), (1, 7)])
    assert_same_rows(batch_table.read(through=0), [(0, 7)])
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "batch=0",
        "batch=1",
    ]


def test_interrupted_replace_preserves_previous_version(spark, tmp_path, interrupt):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(create_small_df(spark, [(1, 1)], SCHEMA))

    interrupt("version=1")
    with pytest.raises(InterruptedError):
        versioned_table.replace(create_small_df(spark, [(2, 2)], SCHEMA))

    assert_same_rows(versioned_table.read(), [(1, 1)])


def test_scratch_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with scratch_table(spark, spark.range(3)) as scratch_df:
        data_file = SharedPath(spark, scratch_df.inputFiles()[0])
        assert scratch_df.count() == 3
        assert get_shared_folder(spark).removeprefix("file:") in str(data_file)
    assert not data_file.exists()


def test_order_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path, interrupt
):
    updates = sorted(
        read_rows(odd_dir, "order_updates"),
        key=lambda row: row["update_id"],
        reverse=True,
    )
    batches = [
        table(spark, "order_updates", rows)
        for rows in (updates[:40], updates[80:], updates[30:90])
    ]
    store = OrderStore(spark, str(tmp_path))
    store.initialize(read_table(spark, odd_dir, "shop_orders"))
    store.merge(batches[0])
    rows_before_failure = store.read().collect()

    interrupt("changes=2")
    with pytest.raises(InterruptedError):
        store.merge(batches[1])
    store.initialize(read_table(spark, odd_dir, "shop_orders"))
    assert_same_rows(store.read(), rows_before_failure)

    for batch_df in (*batches[1:], batches[0]):
        store.merge(batch_df)
    assert_matches_sql(store.read().drop("last_changed_at"), odd_dir, MERGED_ORDERS_SQL)
    assert store.table.keys_merged_after(3).isEmpty()


def test_feature_refresh_recovers_from_interruption_after_order_merge(
    spark, odd_dir, tmp_path, interrupt
):
    updates = read_rows(odd_dir, "order_updates")
    store = FeatureStore(spark, str(tmp_path), read_feature_tables(spark, odd_dir))
    store.initialize()

    interrupt("features/changes=1")
    with pytest.raises(InterruptedError):
        store.refresh(table(spark, "order_updates", updates[:100]))
    assert_matches_sql(store.read(), odd_dir, ORDER_FEATURES_SQL)

    for batch_rows in (updates[100:], updates):
        store.refresh(table(spark, "order_updates", batch_rows))
        assert_matches_sql(store.read(), odd_dir, REFRESHED_FEATURES_SQL)


def test_order_reassignment_refreshes_features_only_for_old_and_new_customer(
    spark, odd_dir, tmp_path
):
    delivered_orders = [
        order for order in read_rows(odd_dir, "shop_orders") if order[DELIVERED_AT]
    ]
    order_to_reassign = next(
        order for order in delivered_orders if order["customer_id"] == "c0"
    )
    store = FeatureStore(spark, str(tmp_path), read_feature_tables(spark, odd_dir))
    store.initialize()

    update = order_to_reassign | {
        "update_id": 1,
        "changed_at": parse_timestamp("2025-01-01"),
        "customer_id": "c1",
    }
    store.refresh(table(spark, "order_updates", [update]))

    expected_keys = [
        (order["order_id"],)
        for order in delivered_orders
        if order["customer_id"] in ("c0", "c1")
    ]
    assert_same_rows(store.features.keys_merged_after(0), expected_keys)


def test_keys_merged_after_raises_when_change_sets_have_expired(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id", "id bigint", history=1, max_change_sets=1
    )
    for key in range(4):
        keyed_table.merge(spark.range(key, key + 1))
    assert_same_rows(keyed_table.keys_merged_after(1), [(2,), (3,)])
    with pytest.raises(LookupError, match="since version 0"):
        keyed_table.keys_merged_after(0)
