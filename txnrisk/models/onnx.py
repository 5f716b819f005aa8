"""Scoring with an ONNX classifier. Requires ``onnxruntime`` on the executors."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length, when

from txnrisk.functions.arrow import to_matrix
from txnrisk.models.trees import read_model_fields
from txnrisk.sources import storage


@dataclass(frozen=True)
class OnnxModel:
    """A binary classifier that takes one float32 matrix and returns per-row class probabilities as its second output."""

    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        """Read a model file from any file system that Spark can access."""
        return cls(storage.read_bytes(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, directory: str, name: str) -> Self:
        """Load the ONNX export of a saved model."""
        has_valid_size = octet_length("onnx_bytes").between(1, storage.SMALL_FILE_BYTES)
        (model_bytes,) = read_model_fields(
            spark, directory, name, when(has_valid_size, col("onnx_bytes"))
        )
        if model_bytes is None:
            raise ValueError(
                f"The model {name!r} has no ONNX form of at most {storage.SMALL_FILE_BYTES} bytes."
            )
        return cls(bytes(model_bytes))

    def probability(self, features: Column | str) -> Column:
        """Return the probability of class 1 for a feature array column. Each task loads the model once."""
        model_bytes = self.content

        @arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                model_bytes, options, providers=["CPUExecutionProvider"]
            )
            for vectors in batches:
                class_probs = session.run(
                    None, {session.get_inputs()[0].name: to_matrix(vectors, np.float32)}
                )[1]
                # ONNX converters emit either a matrix or one class-to-probability map per row.
                fraud_probs = (
                    class_probs[:, 1]
                    if isinstance(class_probs, np.ndarray)
                    else [row[1] for row in class_probs]
                )
                yield pa.array(np.asarray(fraud_probs, np.float64))

        return predict(features)
