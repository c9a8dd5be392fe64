"""Reader for labelled images stored as fixed-length binary records."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loupe.errors import DataQualityError
from loupe.operators.pixels import IMAGE_SHAPE, Shape, to_binary

_RECORDS_PER_BATCH = 2048


def read_labeled_images(
    spark: SparkSession, path: str, shape: Shape = IMAGE_SHAPE
) -> DataFrame:
    """Read ``(data_split, class_code, pixels)`` from headerless files, with one folder per split.

    A record is a class byte followed by the pixel bytes. Files are read in parallel, each by a single task, and
    may be up to 2 GB. Raises before reading any content if a file's size is not a multiple of the record size.
    """
    record_bytes = 1 + math.prod(shape)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    corrupt_file = (
        files.filter(f"length % {record_bytes} != 0").select("path", "length").first()
    )
    if corrupt_file:
        raise DataQualityError(
            f"{corrupt_file.path} has {corrupt_file.length} bytes: not whole records of {record_bytes}."
        )

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split, content in zip(batch["data_split"], batch["content"]):
                records = np.frombuffer(content.as_buffer(), np.uint8).reshape(
                    -1, record_bytes
                )
                for start in range(0, len(records), _RECORDS_PER_BATCH):
                    chunk = records[start : start + _RECORDS_PER_BATCH]
                    yield pa.record_batch(
                        {
                            "data_split": pa.repeat(split, len(chunk)),
                            "class_code": chunk[:, 0].astype(np.int32),
                            "pixels": to_binary(chunk[:, 1:]),
                        }
                    )

    with_split = files.selectExpr(
        "url_decode(replace(split_part(path, '/', -2), '+', '%2B')) AS data_split",
        "content",
    )
    return with_split.mapInArrow(
        parse_records, "data_split string, class_code int, pixels binary"
    )
