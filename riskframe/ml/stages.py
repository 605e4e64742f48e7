"""Base classes for dataclass-based ``pyspark.ml`` stages, and a helper to fit them in sequence."""

from __future__ import annotations

import dataclasses
import io
import typing
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.sources import files
from riskframe.workspace import write_parquet


class Stage(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class FittedStage(Model, MLReadable, MLWritable):
    """A model persisted by serializing its dataclass fields (DataFrames, models or values)."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _FieldWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FieldReader(cls)


def fit_and_transform(
    stages: Sequence[Estimator], df: DataFrame, is_training: Column | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Fit each stage on the training rows only, then transform all rows for the next stage.

    Unlike ``Pipeline.fit``, this also returns the transformed DataFrame, so an expensive stage
    such as a neighbour search runs once for both training and held-out rows.
    """
    models = []
    for stage in stages:
        models.append(stage.fit(df if is_training is None else df.filter(is_training)))
        df = models[-1].transform(df)
    return PipelineModel(models), df


class _FieldWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        fields = _save_fields(self.sparkSession, self._stage, path)
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, {"fields": fields}
        )


class _FieldReader(MLReader):
    def __init__(self, stage_type: type[FittedStage]):
        super().__init__()
        self._stage_type = stage_type

    def load(self, path: str) -> FittedStage:
        class_name = f"{self._stage_type.__module__}.{self._stage_type.__name__}"
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession, class_name)
        return _load_fields(
            self.sparkSession, self._stage_type, metadata["fields"], path
        )


def _save_fields(spark: SparkSession, instance: Any, base_path: str) -> dict[str, Any]:
    """Write DataFrame, model and array fields to ``base_path`` and return the remaining fields."""
    metadata_fields = {}
    for field in dataclasses.fields(instance):
        value = getattr(instance, field.name)
        path = files.join(base_path, field.name)
        if isinstance(value, DataFrame):
            write_parquet(value, path)
        elif isinstance(value, PipelineModel):
            value.write().session(spark).save(path)
        elif isinstance(value, np.ndarray):
            np.save(buffer := io.BytesIO(), value)
            files.write_bytes(spark, f"{path}.npy", buffer.getvalue())
        elif dataclasses.is_dataclass(value):
            metadata_fields[field.name] = _save_fields(spark, value, path)
        else:
            metadata_fields[field.name] = value
    return metadata_fields


def _load_fields(
    spark: SparkSession,
    dataclass_type: type,
    metadata_fields: dict[str, Any],
    base_path: str,
) -> Any:
    field_types = typing.get_type_hints(dataclass_type)
    values = {}
    for name in (field.name for field in dataclasses.fields(dataclass_type)):
        path = files.join(base_path, name)
        if field_types[name] is DataFrame:
            values[name] = spark.read.parquet(path)
        elif field_types[name] is PipelineModel:
            values[name] = PipelineModel.read().session(spark).load(path)
        elif field_types[name] is np.ndarray:
            values[name] = np.load(io.BytesIO(files.read_bytes(spark, f"{path}.npy")))
        elif dataclasses.is_dataclass(field_types[name]):
            values[name] = _load_fields(
                spark, field_types[name], metadata_fields[name], path
            )
        elif name in metadata_fields:
            values[name] = metadata_fields[name]
    return dataclass_type(**values)
