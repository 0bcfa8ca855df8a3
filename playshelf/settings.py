"""Tuning settings for partitioning, batching and scheduling. They affect execution, never results.

Each is read from the Spark session, so it can be tuned with ``--conf``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, source: DataFrame | SparkSession) -> int:
        """Return this setting's value from the given session or DataFrame's session."""
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum narrow rows per key to sort in a single task. Larger groups are split into ranges.
GROUP_ROWS = Setting("spark.playshelf.groupRows", 25_000)

# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = Setting("spark.playshelf.broadcastBytes", 48 * 2**20)

# Maximum ids to push down as a scan filter. Larger sets use a join instead.
MAX_PUSHDOWN_IDS = Setting("spark.playshelf.pushedIds", 500)

# Size of the Bloom filter used when a key set is too large to broadcast. Allow two bytes per key.
BLOOM_FILTER_BYTES = Setting("spark.playshelf.filterBytes", 64 * 2**20)

# Number of vectors per side of a matrix tile.
TILE_ROWS = Setting("spark.playshelf.tileRows", 2_048)

# Maximum seed games per user in a tile. Users with more are split along both dimensions.
TILE_SEEDS = Setting("spark.playshelf.tileSeeds", 16_384)

# Average number of tokens per pack (a batch of tiles), or per batch of documents being encoded as ids.
PACK_WORDS = Setting("spark.playshelf.packWords", 4_000_000)

# Average number of seeds and candidates per pack, regardless of text length.
PACK_ROWS = Setting("spark.playshelf.packRows", 40_000)

# Average number of edges per block of graph nodes. A block with twice as many is split.
BLOCK_LINKS = Setting("spark.playshelf.blockLinks", 1_000_000)

# Number of ids per chunk when generating pairs within a basket or hash bucket.
CHUNK_ITEMS = Setting("spark.playshelf.chunkItems", 256)

# Maximum stop words to inline in the query. Longer lists use a join instead.
INLINE_STOP_WORDS = Setting("spark.playshelf.inlineStopWords", 10_000)

# Maximum commits since a table's last snapshot. An upsert that exceeds this limit triggers compaction.
MAX_UNCOMPACTED_COMMITS = Setting("spark.playshelf.openCommits", 256)

# Maximum rows per file in a table clustered by id. This determines how much a point lookup reads.
MAX_ROWS_PER_FILE = Setting("spark.playshelf.fileRows", 2_000_000)

# Maximum parts in the clustered copy of a growing input. An update that exceeds this limit rebuilds the copy.
COPY_PARTS = Setting("spark.playshelf.copyParts", 16)

# Number of latest responses per user to collect and parse in turn. The rest are parsed only if none is usable.
LATEST_RESPONSES = Setting("spark.playshelf.newestReplies", 5)

# Maximum input files per streaming micro-batch.
STREAM_BATCH_FILES = Setting("spark.playshelf.streamBatchFiles", 10_000)

# Streaming trigger interval in seconds. With 0, the stream processes all available input and stops.
STREAM_INTERVAL = Setting("spark.playshelf.streamIntervalSeconds", 0)
