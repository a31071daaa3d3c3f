"""Scores from a neural network that was trained elsewhere and saved as an ONNX file.

The file is read once and sent to the workers, each of which loads the network
once and runs it on batches of sequences.  The network maps a batch of sequences
(steps by features, single precision) to one number each.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 1024
#: The largest file that is sent to the workers; the format itself allows no more.
LARGEST_FILE = 2**31 - 1


def read_network(spark: SparkSession, path: str, steps: int, features: int) -> bytes:
    """The content of a network file, checked to take sequences of this shape."""
    files = spark.read.format("binaryFile").load(path)
    size = files.agg(F.sum("length")).first()[0]
    if size is None or size > LARGEST_FILE:
        raise ValueError(f"{path} is no network file: {size or 0} bytes")
    content = bytes(files.select("content").first()["content"])
    inputs = _session(content).get_inputs()
    shape = inputs[0].shape[1:] if len(inputs) == 1 else None
    fits = shape is not None and len(shape) == 2 and all(not isinstance(n, int) or n == m for n, m in zip(shape, (steps, features)))
    if not fits:
        raise ValueError(f"the network in {path} takes {[i.shape for i in inputs]}, not sequences of {steps} steps with {features} features")
    return content


def _session(content: bytes):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1  # Spark runs one task per core
    return onnxruntime.InferenceSession(content, options, providers=["CPUExecutionProvider"])


def score_sequences(sequences: DataFrame, path: str, steps: int, features: int, column: str = "sequence", name: str = "score") -> DataFrame:
    """Append the network's number for every sequence; missing values count as 0."""
    spark = sequences.sparkSession
    sent = spark.sparkContext.broadcast(read_network(spark, path, steps, features))

    def load():
        session = _session(sent.value)
        taken = session.get_inputs()[0].name

        def run(batch: np.ndarray) -> np.ndarray:
            return np.asarray(session.run(None, {taken: batch.astype(np.float32)})[0], np.float64).reshape(len(batch))

        return run

    score = predict_batch_udf(load, return_type=T.DoubleType(), batch_size=BATCH_ROWS, input_tensor_shapes=[[steps, features]])
    flat = F.transform(F.flatten(column), lambda x: F.coalesce(x, F.lit(0.0)).cast("float"))
    return sequences.withColumn(name, score(flat))
