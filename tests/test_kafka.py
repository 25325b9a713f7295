"""Tests for the Kafka broker configuration, plus a fake of Spark's Kafka connector.

All hosts and credentials are dummy values, and no network connections are made.
"""

import pickle
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from cadreflow.sources.kafka import BrokerConfig
from cadreflow.streaming.chain_sql import TABLE_FROM_SOURCE_SQL
from tests.builders import spark_settings

KAFKA_AUTH_CONF = {
    "spark.cadreflow.kafka.servers": "broker.invalid:9093",
    "spark.cadreflow.kafka.protocol": "SASL_SSL",
    "spark.cadreflow.kafka.username": "loader",
    "spark.cadreflow.kafka.password": 'sword"fish\\',
}
CLIENT_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9093",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "SCRAM-SHA-256",
    "kafka.sasl.jaas.config": "org.apache.kafka.common.security.scram.ScramLoginModule required "
    r'username="loader" password="sword\"fish\\";',
}


@pytest.fixture(scope="module")
def connector(spark, tmp_path_factory):
    """Register a fake Kafka source that checks credentials and writes one partition per task."""
    root = str(tmp_path_factory.mktemp("broker"))
    required_options = dict(CLIENT_OPTIONS)

    def read_records(topic):
        for partition, file in enumerate(sorted(Path(root).glob(f"{topic}.*"))):
            for offset, text in enumerate(pickle.loads(file.read_bytes())):
                value = None if text is None else text.encode()
                yield partition, offset, datetime(2025, 1, 1), value

    class Client:
        def __init__(self, topic):
            self.topic = topic

    class Writer(Client, DataSourceWriter):
        def write(self, rows):
            values = [row.value for row in rows]
            Path(root, f"{self.topic}.{uuid4().hex}").write_bytes(pickle.dumps(values))
            return WriterCommitMessage()

    class Reader(Client, DataSourceReader):
        def read(self, partition):
            return read_records(self.topic)

    class StreamReader(Client, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"done": False}

        def read(self, start):
            return iter([] if start["done"] else list(read_records(self.topic))), {
                "done": True
            }

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "broker_stand_in"

        def topic(self, option):
            if any(
                self.options.get(name) != value
                for name, value in required_options.items()
            ):
                raise PermissionError("login refused")
            return self.options[option]

        def schema(self):
            return "partition int, offset long, timestamp timestamp, value binary"

        def writer(self, schema, overwrite):
            return Writer(self.topic("topic"))

        def reader(self, schema):
            return Reader(self.topic("subscribe"))

        def simpleStreamReader(self, schema):
            return StreamReader(self.topic("subscribe"))

    spark.dataSource.register(FakeKafkaDataSource)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cadreflow.sources.kafka.CONNECTOR", FakeKafkaDataSource.name())
        yield Path(root)


def test_spark_conf_maps_to_client_options(spark):
    with spark_settings(spark, KAFKA_AUTH_CONF):
        config = BrokerConfig.configured(spark)
    assert config.options() == CLIENT_OPTIONS
    assert "sword" not in repr(config)


def test_extra_client_properties_are_passed_through(spark):
    with spark_settings(
        spark,
        KAFKA_AUTH_CONF | {"spark.cadreflow.kafka.client.ssl.key.password": "tuna"},
    ):
        config = BrokerConfig.configured(spark)
    assert config.options() == CLIENT_OPTIONS | {"kafka.ssl.key.password": "tuna"}
    assert "tuna" not in repr(config)


def test_password_file_overrides_inline_password(spark, tmp_path):
    (tmp_path / "secret").write_text("from file\n")
    password_file_conf = {
        "spark.cadreflow.kafka.passwordFile": str(tmp_path / "secret")
    }
    with spark_settings(spark, KAFKA_AUTH_CONF | password_file_conf):
        assert BrokerConfig.configured(spark).password == "from file"


def test_client_options_for_each_auth_method():
    assert set(BrokerConfig("host").options()) == {
        "kafka.bootstrap.servers",
        "kafka.security.protocol",
    }
    plain_options = BrokerConfig("host", "SASL_SSL", "PLAIN", "me", "pw").options()
    assert "PlainLoginModule" in plain_options["kafka.sasl.jaas.config"]
    custom_jaas_options = BrokerConfig(
        "host", "SASL_SSL", "GSSAPI", jaas_config="Module required;"
    ).options()
    assert custom_jaas_options["kafka.sasl.jaas.config"] == "Module required;"


@pytest.mark.parametrize(
    "settings",
    [
        {"protocol": "TELNET"},
        {"protocol": "SASL_SSL", "username": "me"},
        {"protocol": "SASL_SSL", "mechanism": "GSSAPI"},
        {"protocol": "PLAINTEXT", "username": "me", "password": "pw"},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        BrokerConfig("host", **settings)
