"""Appends: invalid deliveries leave no trace in the model, and ids go on after the largest."""

from __future__ import annotations

from datetime import datetime

import pytest

from cesta import schema
from cesta.plans.load import  load_model
from cesta.sources.store import ModelStore

from fixtures import WORKED_ECONOMY, WORKED_SURVEY, economy_frame, survey_frame


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("model")))
    paths, _ = load_model(spark, survey_frame(spark, WORKED_SURVEY), economy_frame(spark, WORKED_ECONOMY), store.root, "first")
    return store, paths


def arrivals(spark, *ids):
    """Deliveries that arrive in the given order."""
    return spark.createDataFrame([(d, datetime(2025, 5, 1 + i)) for i, d in enumerate(ids)], "entrega_id long, recebido_em timestamp")


def test_largest_ids_are_in_the_manifest(spark, stored):
    store, paths = stored
    assert store.largest_ids(paths) == {"id_regiao": 5, "id_familia": 7, "id_pessoa": 8, "id_indicador": 4}
