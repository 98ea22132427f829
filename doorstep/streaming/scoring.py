"""Score open orders from the change feed to give early warning of late deliveries."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from doorstep.models.registry import ModelRegistry
from doorstep.models.training import predict
from doorstep.operators.changes import get_latest_updates
from doorstep.operators.features import (
    delivered_history,
    build_order_subset_features,
    select_model_inputs,
)
from doorstep.operators.geography import zip_centroids
from doorstep.operators.orders import open_orders
from doorstep.schemas import Tables
from doorstep.sources.stored import KeyedTable, scratch_table
from doorstep.streaming.live import LiveTable, start
from doorstep.workspace import materialize

_SCORE_SCHEMA = "order_id string, update_id bigint, score double, prediction int"


def maintain_open_order_scores(
    updates: DataFrame,
    tables: Tables,
    model_factory: Callable[[], PipelineModel],
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Score each order's latest undelivered state using the change feed and the shop's static ``tables``.

    ``model_factory`` is called only on the first start. The model is saved to ``folder`` and loaded
    from there, so a restarted job scores with the same model.
    """
    spark = updates.sparkSession
    registry = ModelRegistry(spark, f"{folder}/model")
    if registry.is_empty():
        registry.save(model_factory())
    model = registry.load()
    centroids = materialize(zip_centroids(tables["geolocation"]))
    history = materialize(delivered_history(tables))
    scores_table = KeyedTable(spark, f"{folder}/table", "order_id", _SCORE_SCHEMA)

    def process_batch(batch: DataFrame, version: int) -> None:
        with scratch_table(spark, batch) as latest_updates:
            features = build_order_subset_features(
                latest_updates, tables, history, centroids
            )
            scores_table.merge(
                predict(model, select_model_inputs(features, "update_id"), "update_id"),
                version,
            )

    return LiveTable(
        scores_table,
        start(
            get_latest_updates(open_orders(updates)), folder, process_batch, interval
        ),
    )
