"""Message-broker sink for key/value records.

Publishing needs Spark's Kafka connector on the classpath
(``spark-sql-kafka-0-10``); without it ``publish`` raises a clear error
instead of failing deep inside the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_TOPIC = "Analytics"
# Values keep null fields, and times to the microsecond.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def publish(records: DataFrame, servers: str, topic: str = DEFAULT_TOPIC,
            options: dict | None = None) -> None:
    """Write ``(key, value)`` string records to ``topic``."""
    writer = (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
              .write.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    try:
        writer.save()
    except Exception as exc:
        if "kafka" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError("the Kafka connector is not on the classpath; add "
                               "spark-sql-kafka-0-10 to publish messages") from exc
        raise


def publish_stream(records: DataFrame, servers: str, checkpoint: str,
                   topic: str = DEFAULT_TOPIC):
    """Start a streaming write of ``(key, value)`` records to ``topic``."""
    return (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
