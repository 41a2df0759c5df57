"""Merge-on-read storage for large tables where each batch updates only a few keys."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.sums import total
from tillhouse.sources.day_table import conform_to_schema
from tillhouse.sources.folders import Folder, create_empty_df
from tillhouse.sources.versions import Version, VersionLog

# Number of layers at one level that are compacted into a single layer at the next level.
LAYERS_PER_FOLD = 8

_SLOTS = 1024


class _Layer(NamedTuple):
    version: str
    level: int


class KeyedTable:
    """A versioned Parquet table where each version stores only the keys it changes.

    Each version writes a layer, and reads resolve each key to the latest layer that contains it.
    Layers use tiered compaction, as in an LSM tree, so both layer count and write amplification
    grow logarithmically with the number of versions. A key may have multiple rows and may be null.

    Files are sorted by a hash bucket of the ``found_by`` columns (all ``keys`` by default), so
    selective lookups skip most Parquet pages. Without ``keys``, every write overwrites the table.
    """

    def __init__(
        self,
        folder: Folder,
        columns: str,
        keys: Sequence[str] = (),
        found_by: Sequence[str] = (),
    ) -> None:
        self.folder = folder
        self.columns = columns
        self.keys = keys
        self.found_by = found_by
        self._versions = VersionLog(folder)

    @cached_property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromDDL(self.columns)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest snapshot preceding version ``before``."""
        snapshot = self._versions.newest(before)
        return self._shown(self._stored(_get_layers(snapshot)), snapshot)

    def look_up(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match ``lookup_df`` on the ``found_by`` columns.

        ``lookup_df`` is evaluated twice, and should be aggregated so that no key has many rows.
        """
        snapshot = self._versions.newest(before)
        columns = self.found_by or self.keys
        if not snapshot.manifest:
            return create_empty_df(self.folder.spark, self.schema)
        cast_columns = (
            F.col(name).cast(self.schema[name].dataType) for name in columns
        )
        keys_df = lookup_df.select(*cast_columns).toDF(*columns)
        # The collect is bounded by the number of buckets, regardless of the lookup size.
        buckets = [
            str(bucket)
            for (bucket,) in keys_df.select(self._slot()).distinct().collect()
        ]
        df = self._stored(_get_layers(snapshot))
        # A filter that matches most buckets skips no pages and only slows down query planning.
        if len(buckets) < _SLOTS // 4:
            df = df.filter(f"slot IN ({', '.join(buckets) or 'NULL'})")
        structs = keys_df.select(F.struct(*columns).alias("sought"))
        return self._shown(
            df.join(structs, F.struct(*columns) == structs.sought, "semi"), snapshot
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written in ``version``, which must be one of the two latest versions."""
        layer = _Layer(self._versions.newest(version + 1).name, 0)
        return self._stored([layer]).selectExpr(*self.schema.names)

    def put(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``, replacing all rows with the same keys. Replayed versions are no-ops."""
        previous = self._versions.newest()
        pending = self._versions.begin(previous, version)
        if pending is None:
            return
        layers = [
            *(_get_layers(previous) if self.keys else ()),
            _Layer(pending.name, 0),
        ]
        metadata_columns = {
            "slot": self._slot(),
            "put_in": F.lit(pending.number).cast("bigint"),
        }
        self._store(
            conform_to_schema(rows, self.schema).withColumns(metadata_columns),
            layers[-1],
        )
        while (
            sum(layer.level == layers[-1].level for layer in layers) == LAYERS_PER_FOLD
        ):
            merged = _Layer(pending.name, layers[-1].level + 1)
            self._store(
                _get_latest_rows(self._stored(layers[-LAYERS_PER_FOLD:]), self.keys),
                merged,
            )
            layers[-LAYERS_PER_FOLD:] = [merged]
        referenced = (layer.version for layer in _get_layers(previous))
        self._versions.commit(
            previous, pending, {"keys": self.keys, "layers": layers}, referenced
        )

    def add(self, rows: DataFrame, version: int) -> None:
        """Add the metrics in ``rows`` to each key's totals. Evaluates ``rows`` more than once."""
        metrics = [name for name in self.schema.names if name not in self.keys]
        deltas_df = rows.select(*self.schema.names, F.lit(True).alias("is_gain"))
        totals_df = (
            deltas_df.unionByName(
                self.look_up(rows, before=version), allowMissingColumns=True
            )
            .groupBy(*self.keys)
            .agg(
                *(total(name).alias(name) for name in metrics),
                F.max("is_gain").alias("is_gain"),
            )
        )
        self.put(totals_df.filter("is_gain"), version)

    def _slot(self) -> Column:
        return F.pmod(F.hash(*self.found_by or self.keys, F.lit(0)), F.lit(_SLOTS))

    def _path(self, layer: _Layer) -> str:
        return (self._versions.place(layer.version) / f"level-{layer.level}").path

    def _store(self, rows: DataFrame, layer: _Layer) -> None:
        rows.sortWithinPartitions("slot").write.parquet(self._path(layer))

    def _stored(self, layers: Sequence[_Layer]) -> DataFrame:
        if not layers:
            return create_empty_df(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(
            f"{self.columns}, slot int, put_in bigint"
        )
        return reader.parquet(*map(self._path, layers))

    def _shown(self, df: DataFrame, snapshot: Version) -> DataFrame:
        if len(_get_layers(snapshot)) > 1:
            df = _get_latest_rows(df, snapshot.manifest["keys"])
        return df.selectExpr(*self.schema.names)


def _get_layers(snapshot: Version) -> list[_Layer]:
    return [_Layer(*layer) for layer in snapshot.manifest.get("layers", ())]


def _get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_version = F.max("put_in").over(Window.partitionBy(*keys))
    return (
        df.withColumn("newest", latest_version).filter("put_in = newest").drop("newest")
    )
