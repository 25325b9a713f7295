"""Kafka topic source and sink. Requires the ``spark-sql-kafka-0-10`` package on the cluster."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cadreflow.operators.codec import with_staff_id
from cadreflow.schemas import KEY, PARTITION
from cadreflow.settings import (
    PREFIX,
    get_default_batch_size,
    get_secret,
    get_setting,
    get_settings_by_group,
)
from cadreflow.sources.backlog import Backlog
from cadreflow.sources.folders import BatchId

CONNECTOR = "kafka"
PROTOCOLS = ("PLAINTEXT", "SSL", "SASL_PLAINTEXT", "SASL_SSL")

# SASL defaults, used when credentials are configured.
DEFAULT_SASL_PROTOCOL = "SASL_PLAINTEXT"
DEFAULT_MECHANISM = "SCRAM-SHA-256"

# JAAS login module for each username/password SASL mechanism.
LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}

# Wait for all in-sync replicas, prevent duplicates and reordering on retry, and batch for 25 ms.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "25",
}


def _quote_jaas_value(value: str) -> str:
    escapes = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
    return f'"{value.translate(str.maketrans(escapes))}"'


@dataclass(frozen=True)
class BrokerConfig:
    """Kafka connection and authentication settings. Secrets are excluded from ``repr``.

    `client` holds additional Kafka client properties, such as a truststore or client ID.
    """

    servers: str
    protocol: str = "PLAINTEXT"
    mechanism: str = DEFAULT_MECHANISM
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    jaas_config: str | None = field(default=None, repr=False)
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.protocol not in PROTOCOLS:
            raise ValueError(
                f"the protocol must be one of {PROTOCOLS}, not {self.protocol}"
            )
        if not self.uses_sasl:
            if self.username or self.password or self.jaas_config:
                raise ValueError(
                    f"credentials are set, but {self.protocol} does not log in"
                )
        elif not self.jaas_config:
            if self.mechanism not in LOGIN_MODULES:
                raise ValueError(f"{self.mechanism} needs a JAAS configuration")
            if not (self.username and self.password):
                raise ValueError(f"{self.mechanism} needs a user name and a password")

    @classmethod
    def configured(cls, spark: SparkSession) -> BrokerConfig:
        """Build the config from the session's ``spark.cadreflow.kafka.*`` settings."""
        servers = get_setting(spark, "kafka.servers")
        if not servers:
            raise ValueError(f"set {PREFIX}.kafka.servers to use topics on a broker")
        username = get_setting(spark, "kafka.username")
        password = get_secret(spark, "kafka.password")
        jaas_config = get_secret(spark, "kafka.jaasSecret")
        default_protocol = (
            DEFAULT_SASL_PROTOCOL
            if username or password or jaas_config
            else "PLAINTEXT"
        )
        protocol = get_setting(spark, "kafka.protocol") or default_protocol
        mechanism = get_setting(spark, "kafka.mechanism") or DEFAULT_MECHANISM
        client_properties = get_settings_by_group(spark, "kafka.client")
        return cls(
            servers,
            protocol,
            mechanism,
            username,
            password,
            jaas_config,
            client_properties,
        )

    @property
    def uses_sasl(self) -> bool:
        """Whether the protocol uses SASL authentication."""
        return self.protocol.startswith("SASL_")

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's Kafka reader and writer."""
        options = {
            **{f"kafka.{name}": value for name, value in self.client.items()},
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": self.protocol,
        }
        if self.uses_sasl:
            options["kafka.sasl.mechanism"] = self.mechanism
            options["kafka.sasl.jaas.config"] = self.jaas_config or (
                f"{LOGIN_MODULES[self.mechanism]} required "
                f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
            )
        return options


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed `Topic` with at-least-once writes.

    Messages are keyed by staff ID, so each person's messages share a partition and have comparable
    offsets. Offsets define a total order only if the topic has a single partition.
    """

    spark: SparkSession
    name: str
    broker: BrokerConfig

    def create(self) -> None:
        """No-op: topics are auto-created by the broker or provisioned by an administrator."""

    def read(self) -> DataFrame:
        return _to_messages(self._records(self.spark.read))

    def stream(
        self, batch_size: int | None = None, *, in_order: bool = False
    ) -> DataFrame:
        max_offsets = batch_size or get_default_batch_size(self.spark)
        reader = self.spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        return _to_messages(self._records(reader))

    def backlog(self, micro_batch: DataFrame) -> Backlog:
        return Backlog(micro_batch)

    def may_have_partitions(self) -> bool:
        return True

    def parts_by_others(self, writer: str) -> int:
        return 0

    def first_offset(self) -> int:
        return self.read().agg(F.min("msg_offset")).first()[0] or 0

    def next_offset(self) -> int:
        """Return 0. Publisher offsets only set the send order; the broker assigns its own."""
        return 0

    def publish(self, messages: DataFrame, batch: BatchId) -> None:
        keyed_df = with_staff_id(messages).withColumn("key", F.col(KEY).cast("string"))
        # Kafka preserves per-key ordering only if one producer sends all messages for that key.
        partition_key = F.coalesce("key", F.col("msg_offset").cast("string"))
        sorted_df = keyed_df.repartition(partition_key).sortWithinPartitions(
            "msg_offset"
        )
        self._send(sorted_df.select("key", F.col("msg_value").alias("value")))

    def _send(self, records_df: DataFrame) -> None:
        options = PRODUCER_OPTIONS | self.broker.options()
        records_df.write.save(
            format=CONNECTOR, mode="append", topic=self.name, **options
        )

    def _records(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.format(CONNECTOR).load(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=self.spark.sparkContext.defaultParallelism,
            **self.broker.options(),
        )


def _to_messages(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_time"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("partition").alias(PARTITION),
    )
