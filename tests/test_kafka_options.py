"""Option maps for the Kafka source and sink (no broker is reachable here)."""

from tiffin.sources.kafka import MutualTls, topic_sink_options, topic_source_options

# Placeholder PEM text, made up for the test.
TLS = MutualTls("CA-PEM", "CHAIN-PEM", "KEY-PEM")


def test_source_options():
    opts = topic_source_options("broker:9093", "restaurant-sales", TLS, "earliest", 1000, 64)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9093",
        "subscribe": "restaurant-sales",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "PEM",
        "kafka.ssl.keystore.type": "PEM",
        "kafka.ssl.truststore.certificates": "CA-PEM",
        "kafka.ssl.keystore.certificate.chain": "CHAIN-PEM",
        "kafka.ssl.keystore.key": "KEY-PEM",
    }


def test_hostname_verification_can_be_turned_off():
    opts = MutualTls("a", "b", "c", verify_hostname=False).options()
    assert opts["kafka.ssl.endpoint.identification.algorithm"] == ""


def test_sink_options_and_secrets_stay_out_of_repr():
    opts = topic_sink_options("broker:9093", "restaurant-sales", TLS)
    assert opts["topic"] == "restaurant-sales" and opts["kafka.ssl.keystore.key"] == "KEY-PEM"
    assert "KEY-PEM" not in repr(TLS) and "CA-PEM" not in repr(TLS)
