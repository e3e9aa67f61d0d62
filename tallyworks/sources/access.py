"""Connection settings and credentials for S3-compatible object stores.

The session's ``fs.s3a.*`` Hadoop settings are the single source of truth. Spark's built-in readers
and the tasks in ``sources.objects`` both use them, so the whole job connects to the same service.
"""

from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

# Config key suffixes. The prefix is ``fs.s3a.``, or ``fs.s3a.bucket.<name>.`` for per-bucket settings.
_S3A_CONFIG_KEYS = {
    "endpoint": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "use_tls": "connection.ssl.enabled",
    "path_style": "path.style.access",
}


@dataclass(frozen=True)
class StoreAccess:
    """S3 connection settings. Unset fields fall back to the environment, as with any S3 client.

    ``use_tls`` and ``path_style`` take the strings ``true`` or ``false``.
    """

    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)
    use_tls: str | None = None
    path_style: str | None = None

    @classmethod
    def of_session(cls, spark: SparkSession, bucket: str) -> "StoreAccess":
        """Read the session's settings for ``bucket``. Per-bucket settings override global ones."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        bucket_prefix = f"fs.s3a.bucket.{bucket}."
        global_prefix = "fs.s3a."
        return cls(
            **{
                name: hadoop_conf.get(bucket_prefix + key)
                or hadoop_conf.get(global_prefix + key)
                for name, key in _S3A_CONFIG_KEYS.items()
            }
        )

    def use_in(self, spark: SparkSession) -> None:
        """Apply these settings to the session. Call before first accessing the store, as Hadoop caches its clients."""
        for setting in fields(self):
            if (value := getattr(self, setting.name)) is not None:
                spark._jsc.hadoopConfiguration().set(
                    f"fs.s3a.{_S3A_CONFIG_KEYS[setting.name]}", str(value)
                )

    def arrow_options(self) -> dict[str, str | bool]:
        """Return these settings as keyword arguments for Arrow's ``S3FileSystem``."""
        options = {
            "endpoint_override": self.endpoint,
            "region": self.region,
            "access_key": self.access_key,
            "secret_key": self.secret_key,
            "session_token": self.session_token,
            "scheme": "http" if str(self.use_tls).lower() == "false" else None,
            "force_virtual_addressing": bool(self.endpoint)
            and str(self.path_style).lower() != "true",
        }
        return {name: value for name, value in options.items() if value}
