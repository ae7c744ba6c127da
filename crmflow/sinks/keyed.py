"""Tables that support lookups and upserts by key, at a cost proportional to the batch size.

Each upsert is published as a version containing only the changed keys. Large versions are
hash-partitioned by key into bucket directories, so a lookup reads only the buckets for its keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from crmflow import files
from crmflow.operators.joins import BatchKeys
from crmflow.operators.versions import overlay_layers, merge_layers
from crmflow.settings import get_bucket_rows
from crmflow.sinks.tables import VersionedTable

_MAX_BUCKETS = 1 << 16
_BUCKET_COLUMN = "key_bucket"


class KeyedTable(VersionedTable):
    """A table with upsert semantics: an update replaces all rows for its keys and keeps the rest."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        streamed: bool = False,
    ) -> None:
        super().__init__(spark, path, streamed=streamed)
        self.key = list(key)
        self.schema = schema

    def keys_of(self, batch_df: DataFrame, count: int | None = None) -> BatchKeys:
        """Return the keys in a batch. Pass its row ``count``, if known, to avoid a scan."""
        return BatchKeys(batch_df, self.key, count)

    def lookup(
        self,
        keys: BatchKeys,
        before: str | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Return the rows matching ``keys``, optionally as they were ``before`` the given tag."""
        paths_by_version = [
            self._folders_for(keys, version_dir) for version_dir in self.folders(before)
        ]
        layers = [
            self._load(paths, schema or self.schema, nested=True)
            for paths in paths_by_version or [[]]
        ]
        return merge_layers(layers, self.key, keys.touched)

    def update(self, df: DataFrame, count: int, tag: str | None = None) -> DataFrame:
        """Upsert ``df``, which has approximately ``count`` rows, and read back the written rows."""
        if not self.has(tag) and (to_compact := self._due_for_folding()):
            layers = [
                self._load([self._folder(version)], nested=True)
                for version in to_compact
            ]
            total_rows = sum(layer.count() for layer in layers)
            self._publish_keyed(
                f"update.{to_compact[0].number}",
                overlay_layers(layers, self.key),
                total_rows,
                None,
            )
        return self._publish_keyed("update", df, count, tag)

    def rebuild(self, df: DataFrame, count: int, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which has approximately ``count`` rows, and read it back."""
        return self._publish_keyed("replace", df, count, tag)

    def _publish_keyed(
        self, kind: str, df: DataFrame, count: int, tag: str | None
    ) -> DataFrame:
        self._declare_key(self.key)
        num_buckets = min(
            1 << (count // get_bucket_rows(self.spark)).bit_length(), _MAX_BUCKETS
        )
        if num_buckets == 1:
            return self._publish(kind, df, tag).drop(_BUCKET_COLUMN)
        # Offset IDs by the bucket count, a power of two, so the count can be derived from any ID.
        bucket_id = num_buckets + pmod(xxhash64(*self.key), lit(num_buckets))
        bucketed_df = df.withColumn(_BUCKET_COLUMN, bucket_id).hint(
            "rebalance", _BUCKET_COLUMN
        )
        return self._publish(kind, bucketed_df, tag, [_BUCKET_COLUMN]).drop(
            _BUCKET_COLUMN
        )

    def _write(
        self, df: DataFrame, version_dir: str, partition_by: Sequence[str] = ()
    ) -> None:
        super()._write(df, version_dir, partition_by)
        # An empty partitioned write creates no data files, so add an empty one to preserve the schema.
        if partition_by and not self._buckets_in(version_dir):
            df.drop(*partition_by).limit(0).write.parquet(version_dir, mode="append")

    def _buckets_in(self, version_dir: str) -> set[int]:
        entries = [
            name.partition("=") for name in files.list_names(self.spark, version_dir)
        ]
        return {
            int(bucket_id)
            for column, _, bucket_id in entries
            if column == _BUCKET_COLUMN
        }

    def _folders_for(self, keys: BatchKeys, version_dir: str) -> list[str]:
        """Prune a version to the directories that may contain ``keys``."""
        bucket_ids = self._buckets_in(version_dir)
        if not bucket_ids:
            return [version_dir]
        num_buckets = 1 << (min(bucket_ids).bit_length() - 1)
        candidate_ids = {
            num_buckets + remainder % num_buckets
            for remainder in keys.remainders(_MAX_BUCKETS)
        }
        return [
            f"{version_dir}/{_BUCKET_COLUMN}={bucket_id}"
            for bucket_id in sorted(bucket_ids & candidate_ids)
        ]
