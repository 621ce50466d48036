"""Access to an S3-compatible object store through Hadoop's ``s3a://`` file system."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Maps the standard AWS environment variables to their S3A config keys.
_ENV_VAR_TO_SETTING = {
    "AWS_ENDPOINT_URL": "fs.s3a.endpoint",
    "AWS_ACCESS_KEY_ID": "fs.s3a.access.key",
    "AWS_SECRET_ACCESS_KEY": "fs.s3a.secret.key",
    "AWS_SESSION_TOKEN": "fs.s3a.session.token",
}


def object_store_settings(
    environment: Mapping[str, str] = os.environ,
) -> dict[str, str]:
    """Build S3A settings from environment variables, with no default endpoint or credentials.

    Path-style access is enabled because self-hosted stores require it.
    """
    settings = {
        config_key: environment[env_var]
        for env_var, config_key in _ENV_VAR_TO_SETTING.items()
        if environment.get(env_var)
    }
    if ("fs.s3a.access.key" in settings) != ("fs.s3a.secret.key" in settings):
        raise ValueError(
            "set both AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY, or neither"
        )
    return {**settings, "fs.s3a.path.style.access": "true"}


def configure_object_store(spark: SparkSession, location: str) -> None:
    """Apply the S3A settings to a running session if ``location`` is an ``s3a://`` URI."""
    if location.startswith("s3a://"):
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        for config_key, value in object_store_settings().items():
            hadoop_conf.set(config_key, value)
