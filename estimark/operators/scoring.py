"""Scoring with a model the user supplies, in Arrow micro-batches.

The user gives a ``SuppliedModel``, which loads a base and attaches adapters to
it, or one function ``make_predict_fn(base_model_id, adapter_id)``. Both end in
``predict(input_ids, attention_mask) -> scores`` on NumPy arrays of shape
``(rows, max_len)``. Rows of one adapter are placed in as few partitions as
their number needs (``place_by_adapter``), so an adapter is loaded where its rows
are and not by every worker, while a large project still spreads over many tasks.
Each Arrow batch is split by model, in ``batch_size`` chunks. The predict
functions are cached per Python worker, so a shared base loads once per worker.
"""

from __future__ import annotations

import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estimark.operators.joins import small_side_join
from estimark.session import checkpointed, ship_package

PredictFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
MakePredictFn = Callable[[str, str], PredictFn]

# Models and adapters that a Python worker keeps; the least recently used go.
KEPT_MODELS = 2
KEPT_ADAPTERS = 32


@dataclass(frozen=True)
class SuppliedModel:
    """A model in two steps, so that adapters share a loaded base:
    ``load_base(base_model_id)`` and ``attach(base, adapter_id)``, which returns
    the predict function."""

    load_base: Callable[[str], object]
    attach: Callable[[object, str], PredictFn]


class _Loaded:
    """Bases and adapters of one model in this worker."""

    def __init__(self, model: SuppliedModel):
        self.model = model
        self.bases: dict[str, object] = {}
        self.adapters: OrderedDict[tuple[str, str], PredictFn] = OrderedDict()

    def predict_fn(self, base_model_id: str, adapter_id: str) -> PredictFn:
        key = (base_model_id, adapter_id)
        if key not in self.adapters:
            if base_model_id not in self.bases:
                self.bases[base_model_id] = self.model.load_base(base_model_id)
            self.adapters[key] = self.model.attach(self.bases[base_model_id], adapter_id)
            if len(self.adapters) > KEPT_ADAPTERS:
                self.adapters.popitem(last=False)
        self.adapters.move_to_end(key)
        return self.adapters[key]


_WORKER_MODELS: OrderedDict[str, _Loaded] = OrderedDict()


def _loaded(key: str, model: SuppliedModel) -> _Loaded:
    """The worker's copy of the model that the driver gave ``key``."""
    if key not in _WORKER_MODELS:
        _WORKER_MODELS[key] = _Loaded(model)
        if len(_WORKER_MODELS) > KEPT_MODELS:
            _WORKER_MODELS.popitem(last=False)
    _WORKER_MODELS.move_to_end(key)
    return _WORKER_MODELS[key]


def place_by_adapter(encoded: DataFrame, spread_by: list[str], least_rows: int = 256) -> DataFrame:
    """``encoded`` with the rows of each (``base_model_id``, ``adapter_id``) next
    to each other, in partitions of about equal size.

    All rows are thought of in one line, adapter after adapter, which is cut into
    one part per shuffle partition, but none under ``least_rows``. An adapter with
    a third of the rows so takes a third of the partitions, and small ones share
    one. Within its stretch a row's place follows from a hash of ``spread_by``.
    Rows of a single adapter stay where they are.
    """
    model = ["base_model_id", "adapter_id"]
    # One row per adapter, so one task can add them up.
    before = Window.orderBy(*model).rowsBetween(Window.unboundedPreceding, -1)
    sizes = encoded.groupBy(*model).agg(F.count(F.lit(1)).alias("_n"))
    sizes = checkpointed(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    adapters, rows = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    if adapters < 2:
        return encoded
    wanted = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_rows = max(least_rows, -(-rows // wanted))
    place = F.col("_before") + F.pmod(F.xxhash64(*spread_by), F.col("_n"))
    part = F.coalesce(F.floor(place / part_rows), F.lit(0)).cast("int")  # a row without a model has no place
    placed = small_side_join(encoded, sizes, model, how="left", known_rows=adapters).withColumn("_part", part)
    return placed.repartitionById(-(-rows // part_rows), "_part").sortWithinPartitions(*model).select(*encoded.columns)


def score_batches(
    encoded: DataFrame,
    model: SuppliedModel | MakePredictFn,
    key_cols: list[str],
    batch_size: int = 16,
) -> DataFrame:
    """``key_cols + [y_pred]`` for rows carrying ``base_model_id``,
    ``adapter_id``, ``input_ids`` and ``attention_mask``.

    ``model`` is a ``SuppliedModel`` or a ``make_predict_fn``. The score of a row
    does not depend on the batch size or partitioning; a row without a model gets
    a null.
    """
    ship_package(encoded.sparkSession)
    if not isinstance(model, SuppliedModel):
        make = model
        model = SuppliedModel(lambda base_model_id: base_model_id, lambda base, adapter_id: make(base, adapter_id))
    # Made here once per call: functions that are unpickled have no identity.
    key = uuid.uuid4().hex
    cols = [*key_cols, "base_model_id", "adapter_id", "input_ids", "attention_mask"]
    src = place_by_adapter(encoded.select(*dict.fromkeys(cols)), key_cols)
    out_schema = T.StructType([*[src.schema[c] for c in key_cols], T.StructField("y_pred", T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = _loaded(key, model)
        for pdf in batches:
            if pdf.empty:
                continue
            preds = np.full(len(pdf), np.nan)
            for (base, adapter), idx in pdf.groupby(["base_model_id", "adapter_id"], sort=False).indices.items():
                fn = loaded.predict_fn(base, adapter)
                ids = np.stack(pdf["input_ids"].iloc[idx].to_numpy()).astype(np.int64)
                mask = np.stack(pdf["attention_mask"].iloc[idx].to_numpy()).astype(np.int64)
                for start in range(0, len(idx), batch_size):
                    stop = start + batch_size
                    preds[idx[start:stop]] = np.asarray(fn(ids[start:stop], mask[start:stop]), dtype=np.float64)
            out = pdf[key_cols].copy()
            out["y_pred"] = preds
            yield out

    return src.mapInPandas(run, out_schema)


def cross_model_errors(
    encoded: DataFrame, model: SuppliedModel, base_model_id: str, adapters: dict[str, str], batch_size: int = 256
) -> DataFrame:
    """``model_project, project, test_size, mae``: every row of ``encoded``
    (project, storypoint, input_ids, attention_mask) predicted with every
    adapter of one shared base. ``adapters`` maps adapter ids to projects.

    Errors are summed where the rows are, so only sums per pair of projects
    move. Each pass over the rows uses as many adapters as a worker keeps.
    """
    ship_package(encoded.sparkSession)
    key = uuid.uuid4().hex
    columns = "model_project string, project string, n long, total double"

    def errors(block: list[tuple[str, str]]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            loaded = _loaded(key, model)
            for pdf in batches:
                if pdf.empty:
                    continue
                ids = np.stack(pdf["input_ids"].to_numpy()).astype(np.int64)
                mask = np.stack(pdf["attention_mask"].to_numpy()).astype(np.int64)
                for adapter_id, project in block:
                    fn = loaded.predict_fn(base_model_id, adapter_id)
                    preds = [fn(ids[k : k + batch_size], mask[k : k + batch_size]) for k in range(0, len(ids), batch_size)]
                    error = (pdf["storypoint"] - np.concatenate(preds)).abs().groupby(pdf["project"])
                    sums = error.agg(["size", "sum"]).reset_index()
                    sums.columns = ["project", "n", "total"]
                    yield sums.assign(model_project=project)[["model_project", "project", "n", "total"]]

        return run

    listed = sorted(adapters.items())
    src = encoded.select("project", "storypoint", "input_ids", "attention_mask")
    sums = encoded.sparkSession.createDataFrame([], columns)
    for begin in range(0, len(listed), KEPT_ADAPTERS):
        sums = sums.unionByName(src.mapInPandas(errors(listed[begin : begin + KEPT_ADAPTERS]), columns))
    return sums.groupBy("model_project", "project").agg(
        F.sum("n").alias("test_size"), (F.sum("total") / F.sum("n")).alias("mae")
    )


class WeightTableModel:
    """A per-project model read from written weight tables of the default
    estimator (``component, project, token_id, n, value`` Parquet).

    The shared ``base`` weights load once per worker. Attaching an adapter reads
    its own project's ``bias`` and ``delta`` weights only, which are bounded by
    the vocabulary. Adapter ids map to projects through ``adapters``.
    """

    def __init__(self, weights_path: str, adapters: dict[str, str], vocab_size: int):
        self.weights_path = weights_path
        self.adapters = dict(adapters)
        self.vocab_size = vocab_size

    @property
    def supplied(self) -> SuppliedModel:
        return SuppliedModel(self.load_base, self.attach)

    def _read(self, component: str, project: str | None = None) -> pd.DataFrame:
        import pyarrow.dataset as ds

        wanted = ds.field("component") == component
        if project is not None:
            wanted &= ds.field("project") == project
        table = ds.dataset(self.weights_path, format="parquet").to_table(columns=["token_id", "value"], filter=wanted)
        return table.to_pandas()

    def load_base(self, base_model_id: str) -> np.ndarray:
        base = np.zeros(self.vocab_size + 1)
        rows = self._read("base")
        base[rows["token_id"].to_numpy(dtype=np.int64)] = rows["value"].to_numpy()
        return base

    def attach(self, base: np.ndarray, adapter_id: str) -> PredictFn:
        project = self.adapters[adapter_id]
        biases, deltas = self._read("bias", project)["value"], self._read("delta", project)
        bias = float(biases.iloc[0]) if len(biases) else float("nan")
        weight = base.copy()
        weight[deltas["token_id"].to_numpy(dtype=np.int64)] += deltas["value"].to_numpy()
        weight[0] = 0.0

        def predict(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            kept = mask.sum(axis=1)
            total = (weight[ids] * mask).sum(axis=1)
            mean = np.divide(total, kept, out=np.zeros(len(ids)), where=kept > 0)
            return bias + mean

        return predict


def adapters_of(model_registry: DataFrame) -> dict[str, str]:
    """adapter_id -> project from the registry (one row per project)."""
    return {r["adapter_id"]: r["project"] for r in model_registry.select("adapter_id", "project").collect()}


def with_model(df: DataFrame, model_registry: DataFrame, project: str | None = None) -> DataFrame:
    """Attach ``base_model_id`` and ``adapter_id`` of each row's project from
    the registry (one row per project, broadcast), or those of the fixed
    ``project`` as constants."""
    reg = model_registry.select("project", "base_model_id", "adapter_id")
    if project is None:
        return small_side_join(df, reg, "project", how="left")
    rows = reg.filter(F.col("project") == project).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"project {project}: expected one registered model, found {len(rows)}")
    return df.withColumns({"base_model_id": F.lit(rows[0]["base_model_id"]), "adapter_id": F.lit(rows[0]["adapter_id"])})
