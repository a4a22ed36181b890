"""JSON Lines outbox directories for consumers outside Spark, such as a webhook sender."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.sinks.folder import Folder

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def publish(df: DataFrame, outbox_path: str, batch_name: str) -> None:
    """Write `df` as JSON Lines to `outbox_path/batch_name`, unless it is empty or the batch already exists.

    The batch is staged in a hidden directory and then renamed, so it is published atomically and only once.
    """
    folder = Folder(df.sparkSession, outbox_path)
    if folder.has(batch_name) or df.isEmpty():
        return
    temp_name = f"_draft-{uuid.uuid4().hex}"
    df.write.options(**JSON_OPTIONS).json(folder.child(temp_name))
    folder.move(temp_name, batch_name)


def read_outbox_batch(
    spark: SparkSession, outbox_path: str, batch_name: str, schema: StructType
) -> DataFrame:
    """Read an outbox batch, returning an empty DataFrame if it was never published."""
    folder = Folder(spark, outbox_path)
    return spark.read.load(
        [folder.child(batch_name)] if folder.has(batch_name) else [],
        "json",
        schema,
        **JSON_OPTIONS,
    )


def read_outbox_stream(
    spark: SparkSession, outbox_path: str, key_fields: Sequence[str]
) -> DataFrame:
    """Stream an outbox as `key` and `value` columns that Spark's Kafka sink can write to a compacted topic."""
    key = F.to_json(
        F.array(*(F.get_json_object("value", f"$.{name}") for name in key_fields))
    )
    return (
        spark.readStream.option("recursiveFileLookup", "true")
        .text(str(outbox_path))
        .select(key.alias("key"), "value")
    )
