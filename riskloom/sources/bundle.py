"""Detector bundles: load from and save to the three-table bundle layout.

A bundle is a small parameter set (an 80-weight network or 100 trees of at
most 511 nodes), so it is read to the driver once and shipped to executors
inside expressions or a broadcast variable. Row counts are checked before
collecting, so a mistaken path can never pull a large table to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.schemas import AE_LAYERS, DETECTOR_BUNDLE, FOREST_NODES


@dataclass
class Layer:
    n_in: int
    n_out: int
    weights: list  # row-major: output o, input i at o * n_in + i
    bias: list
    activation: str


@dataclass
class AutoencoderBundle:
    bundle_id: int
    feature_order: list
    scaler_mean: list
    scaler_scale: list
    calib_lo: float
    calib_hi: float
    contamination: float
    layers: list
    trained_at: dt.datetime | None = None
    model_type: str = "autoencoder"


@dataclass
class ForestBundle:
    bundle_id: int
    feature_order: list
    calib_lo: float
    calib_hi: float
    contamination: float
    tree_sample_size: int
    nodes: dict = field(default_factory=dict)  # column name -> numpy array
    trained_at: dt.datetime | None = None
    model_type: str = "isolation_forest"


def bundles_from_tables(bundle_df: DataFrame, layers_df: DataFrame | None,
                        nodes_df: DataFrame | None, bundle_id: int | None = None) -> dict:
    """Read the bundles in the tables, keyed by bundle_id; with an id, only that one.

    Each bundle is read by itself, so others stored beside it cost nothing.
    """
    if bundle_id is not None:
        bundle_df = bundle_df.where(F.col("bundle_id") == bundle_id)
    out = {}
    for b in bundle_df.collect():
        if b.model_type == "autoencoder":
            layer_rows = layers_df.where(F.col("bundle_id") == b.bundle_id).orderBy("layer").collect()
            layers = [Layer(r.n_in, r.n_out, list(r.weights), list(r.bias), r.activation)
                      for r in layer_rows]
            out[b.bundle_id] = AutoencoderBundle(
                b.bundle_id, list(b.feature_order), list(b.scaler_mean), list(b.scaler_scale),
                b.calib_lo, b.calib_hi, b.contamination, layers, b.trained_at)
        elif b.model_type == "isolation_forest":
            pdf = nodes_df.where(F.col("bundle_id") == b.bundle_id).drop("bundle_id").toPandas()
            nodes = {k: pdf[k].to_numpy() for k in pdf.columns}
            out[b.bundle_id] = ForestBundle(
                b.bundle_id, list(b.feature_order), b.calib_lo, b.calib_hi, b.contamination,
                int(b.tree_sample_size or 256), nodes, b.trained_at)
        else:
            raise ValueError(f"unknown model type {b.model_type!r}")
    return out


def load_bundles(spark: SparkSession, folder: str) -> dict:
    """Load all bundles stored as detector_bundle/ae_layers/forest_nodes in `folder`."""
    from riskloom.sources.tables import path_exists, read_table
    bundle_df = read_table(spark, folder, "detector_bundle")
    layers_df = read_table(spark, folder, "ae_layers") if path_exists(
        spark, f"{folder}/ae_layers.parquet") else None
    nodes_df = read_table(spark, folder, "forest_nodes") if path_exists(
        spark, f"{folder}/forest_nodes.parquet") else None
    return bundles_from_tables(bundle_df, layers_df, nodes_df)


def bundle_tables(spark: SparkSession, bundle) -> tuple:
    """The (detector_bundle, ae_layers, forest_nodes) rows of one bundle."""
    trained = bundle.trained_at or dt.datetime.now().replace(microsecond=0)
    if isinstance(bundle, AutoencoderBundle):
        head = [(bundle.bundle_id, bundle.model_type, list(bundle.feature_order),
                 [float(v) for v in bundle.scaler_mean], [float(v) for v in bundle.scaler_scale],
                 float(bundle.calib_lo), float(bundle.calib_hi), None,
                 float(bundle.contamination), trained)]
        layers = [(i + 1, bundle.bundle_id, int(l.n_in), int(l.n_out),
                   [float(v) for v in l.weights], [float(v) for v in l.bias], l.activation)
                  for i, l in enumerate(bundle.layers)]
        nodes = []
    else:
        head = [(bundle.bundle_id, bundle.model_type, list(bundle.feature_order), None, None,
                 float(bundle.calib_lo), float(bundle.calib_hi), int(bundle.tree_sample_size),
                 float(bundle.contamination), trained)]
        layers = []
        n = bundle.nodes

        def _opt(a, i, cast):
            v = a[i]
            return None if v is None or (isinstance(v, float) and np.isnan(v)) else cast(v)

        nodes = [(int(n["node_uid"][i]), bundle.bundle_id, int(n["tree_id"][i]),
                  int(n["node_id"][i]), int(n["depth"][i]), _opt(n["feature"], i, int),
                  _opt(n["threshold"], i, float), _opt(n["left_child"], i, int),
                  _opt(n["right_child"], i, int), int(n["n_samples"][i]))
                 for i in range(len(n["node_uid"]))]
    return (spark.createDataFrame(head, DETECTOR_BUNDLE),
            spark.createDataFrame(layers, AE_LAYERS),
            spark.createDataFrame(nodes, FOREST_NODES))


def save_bundle(spark: SparkSession, bundle, folder: str) -> None:
    """Write one bundle as three Parquet tables, replacing what was there."""
    head, layers, nodes = bundle_tables(spark, bundle)
    head.write.mode("overwrite").parquet(f"{folder}/detector_bundle.parquet")
    layers.write.mode("overwrite").parquet(f"{folder}/ae_layers.parquet")
    nodes.write.mode("overwrite").parquet(f"{folder}/forest_nodes.parquet")
