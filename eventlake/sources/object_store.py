"""Access to an S3-compatible store through Hadoop's S3A connector."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from eventlake.storage import files


@dataclass(frozen=True)
class Bucket:
    """An S3-compatible bucket accessed through an endpoint with static credentials.

    Uses path-style access because self-hosted stores have no per-bucket DNS names. TLS is enabled
    unless the endpoint starts with ``http://``.
    """

    name: str
    endpoint: str
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)

    @classmethod
    def from_environment(
        cls, name: str, endpoint: str, environment: Mapping[str, str] = os.environ
    ) -> Bucket:
        """Read credentials from the AWS environment variables to keep them off the command line."""
        return cls(
            name,
            endpoint,
            environment["AWS_ACCESS_KEY_ID"],
            environment["AWS_SECRET_ACCESS_KEY"],
        )

    def uri(self, *path_parts: str) -> str:
        """Return the S3A URI of an object or prefix in the bucket."""
        return files.join(f"s3a://{self.name}", *path_parts)

    def hadoop_settings(self) -> dict[str, str]:
        """Return the per-bucket S3A settings. Other buckets keep the cluster's configuration."""
        s3a_options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
            "path.style.access": "true",
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return {
            f"fs.s3a.bucket.{self.name}.{key}": value
            for key, value in s3a_options.items()
        }

    def connect(self, spark: SparkSession) -> None:
        """Configure the session and its executors for this bucket. Call before the first access."""
        files.set_hadoop_conf(spark, self.hadoop_settings())
