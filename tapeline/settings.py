"""Settings for the ingestion stages.

Each can be set with a command-line flag (``--schema-id``) or an environment variable
(``TAPELINE_SCHEMA_ID``); the flag takes precedence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any

ENVIRONMENT_PREFIX = "TAPELINE_"


def _setting(
    default: Any, help_text: str, choices: Sequence[str] = (), secret: bool = False
) -> Any:
    return field(
        default=default,
        repr=not secret,
        metadata={"help": help_text, "choices": choices},
    )


@dataclass(frozen=True)
class Settings:
    """Source, sink and runtime configuration for the ingestion stages."""

    root: str = _setting("", "address that holds lake, curated table and quarantines")
    checkpoints: str = _setting(
        "", "folder for saved progress; default ROOT/checkpoints"
    )
    trigger_seconds: float = _setting(30.0, "time between batches")
    batch_limit: int = _setting(
        0, "most files, notices or Kafka records in a batch; 0 for default"
    )
    sweep_seconds: float = _setting(
        3600.0, "time between searches for other writers' lake files"
    )

    feed: str = _setting("", "folder in which feed messages land; default ROOT/feed")
    feed_format: str = _setting(
        "parquet", "format of the landed files", ("parquet", "text")
    )
    symbols: str = _setting("", "comma-separated symbols to publish; default all")

    brokers: str = _setting(
        "", "Kafka brokers; without them the topic is ROOT/topics/TOPIC"
    )
    topic: str = _setting("trades", "name of the topic")
    schema_file: str = _setting("", "Avro schema of a trade; default the packaged one")
    schema_id: int = _setting(1, "schema id that the producer writes into each header")

    start_from: str = _setting(
        "latest", "where a new lake writer begins", ("latest", "earliest")
    )
    on_malformed: str = _setting(
        "stop", "what a corrupt record does", ("stop", "null_row")
    )

    database: str = _setting("tapeline", "catalog database of the curated table")
    table: str = _setting("raw_trades", "name of the curated table")

    s3_endpoint: str = _setting("", "address of an S3-compatible store")
    s3_access_key: str = _setting(
        "", "access key; default Hadoop's credentials", secret=True
    )
    s3_secret_key: str = _setting(
        "", "secret key; best given in the environment", secret=True
    )

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("the setting root is required")
        for setting in fields(self):
            choices = setting.metadata["choices"]
            if choices and getattr(self, setting.name) not in choices:
                raise ValueError(
                    f"the setting {setting.name} must be {' or '.join(choices)}"
                )

    @classmethod
    def gather(
        cls, flags: Mapping[str, Any], environment: Mapping[str, str]
    ) -> "Settings":
        """Resolve each setting from ``flags``, then ``environment``, then its default."""
        overrides = {}
        for setting in fields(cls):
            value = flags.get(setting.name)
            if value is None:
                value = environment.get(ENVIRONMENT_PREFIX + setting.name.upper())
            if value is not None:
                overrides[setting.name] = setting.type(value)
        return cls(**overrides)

    @property
    def feed_folder(self) -> str:
        """Landing directory for feed messages."""
        return self.feed or f"{self.root}/feed"

    @property
    def topic_folder(self) -> str:
        """Directory that backs the topic when no brokers are configured."""
        return f"{self.root}/topics/{self.topic}"

    @property
    def table_folder(self) -> str:
        """Storage location of the curated table."""
        return f"{self.root}/curated/{self.table}"

    def spark_conf(self) -> dict[str, str]:
        """Return the Spark S3A configuration for accessing the object store."""
        s3a = {
            "endpoint": self.s3_endpoint,
            "access.key": self.s3_access_key,
            "secret.key": self.s3_secret_key,
        }
        if self.s3_endpoint:
            # Self-hosted stores lack virtual-hosted-style bucket addressing, and often TLS.
            s3a["path.style.access"] = "true"
            s3a["connection.ssl.enabled"] = str(
                not self.s3_endpoint.startswith("http:")
            ).lower()
        return {
            f"spark.hadoop.fs.s3a.{key}": value for key, value in s3a.items() if value
        }
