"""The order topic on a Kafka broker, over mutual TLS.

Certificates and keys are passed as PEM text; they are never written to
logs or shown in ``repr``. Reading needs Spark's Kafka connector on the
classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MutualTls:
    """PEM material for a mutual-TLS connection."""

    ca_certificate: str = field(repr=False)
    client_certificate_chain: str = field(repr=False)
    client_key: str = field(repr=False)
    verify_hostname: bool = True

    def options(self) -> dict[str, str]:
        opts = {
            "kafka.security.protocol": "SSL",
            "kafka.ssl.truststore.type": "PEM",
            "kafka.ssl.keystore.type": "PEM",
            "kafka.ssl.truststore.certificates": self.ca_certificate,
            "kafka.ssl.keystore.certificate.chain": self.client_certificate_chain,
            "kafka.ssl.keystore.key": self.client_key,
        }
        if not self.verify_hostname:
            # An empty algorithm turns broker hostname verification off.
            opts["kafka.ssl.endpoint.identification.algorithm"] = ""
        return opts


def topic_source_options(
    servers: str,
    topic: str,
    tls: MutualTls | None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka stream subscribed to one topic.

    Offsets the broker has already deleted are skipped without failing the
    query (``failOnDataLoss=false``), as a continuously running landing job
    must outlive the topic's retention. ``max_offsets_per_trigger`` bounds a
    micro-batch (a backfill then runs as many bounded batches), and
    ``min_partitions`` splits the topic's partitions into at least that many
    tasks, so a topic with few or unevenly used partitions still keeps every
    core busy without a shuffle.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions is not None:
        opts["minPartitions"] = str(int(min_partitions))
    if tls is not None:
        opts.update(tls.options())
    return opts


def topic_sink_options(servers: str, topic: str, tls: MutualTls | None) -> dict[str, str]:
    """Options of a Kafka sink writing to one topic."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    if tls is not None:
        opts.update(tls.options())
    return opts


def read_order_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    tls: MutualTls | None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The order topic as a stream of raw records (Kafka's seven columns)."""
    opts = topic_source_options(
        servers, topic, tls, starting_offsets, max_offsets_per_trigger, min_partitions
    )
    return spark.readStream.format("kafka").options(**opts).load()


def publish_to_topic(messages: DataFrame, servers: str, topic: str, tls: MutualTls | None) -> None:
    """Write one keyless message per row of ``messages`` (a ``value`` column)."""
    (
        messages.select(F.lit(None).cast("binary").alias("key"), "value")
        .write.format("kafka")
        .options(**topic_sink_options(servers, topic, tls))
        .save()
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic to read order messages from and publish them to."""

    servers: str
    topic: str
    tls: MutualTls | None = field(default=None, repr=False)

    def records(self, spark: SparkSession, starting_offsets: str = "earliest") -> DataFrame:
        """The topic as a stream of raw records."""
        return read_order_topic(spark, self.servers, self.topic, self.tls, starting_offsets)

    def publish(self, messages: DataFrame) -> None:
        publish_to_topic(messages, self.servers, self.topic, self.tls)
