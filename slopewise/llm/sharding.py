"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose hash starts with its prefix. It is split on the next bit only if it exceeds the byte
limit, so when the corpus grows, every shard that still fits keeps its id and its documents. A bucket id is a leading
1 bit followed by the prefix: 1 is the whole corpus, and the children of bucket b are 2b and 2b + 1.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from slopewise.llm.corpus import document_id, document_text
from slopewise.operators.lookup import join_lookup
from slopewise.operators.positions import number_rows
from slopewise.storage.folders import Folder, checkpoint

# The high bits of a hash come from the id, for point lookups. The low bits come from the text, to split duplicate ids.
_ID_BITS, _TEXT_BITS = 44, 18
_HASH_BITS = _ID_BITS + _TEXT_BITS
# The range of the text bits divided by the golden ratio. Its multiples cover that range evenly (Fibonacci hashing).
_COPY_STEP = 162_013
_BITS_PER_PASS = 16
_ID_BYTES = 8
_DIRECTORY_SCHEMA = "shard bigint, depth int, prefix string, n_documents bigint, n_bytes bigint, oversized boolean"


class ShardedCorpus:
    """Reader for a sharded corpus written by `write_shards`.

    Attributes:
        directory: one row per shard with its id, ``depth``, ``prefix`` as a bit string, ``n_documents``, ``n_bytes``
            and an ``oversized`` flag. Empty buckets are omitted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._schema = spark.read.parquet((self._folder / "schema").path).schema
        self.directory = (self._folder / "directory").read(_DIRECTORY_SCHEMA)

    def documents(self) -> DataFrame:
        """Return all stored rows, including the ``shard`` column."""
        return (self._folder / "shards").read(self._schema)

    def find(self, doc_id: int) -> DataFrame:
        """Return the rows with this id, reading only the shards that the directory maps it to (usually one)."""
        prefix_bits = least("depth", lit(_ID_BITS))
        id_hash = _id_hash(xxhash64(lit(doc_id).cast("bigint")))
        is_match = _drop_bits("shard", col("depth") - prefix_bits) == _drop_bits(
            id_hash, _ID_BITS - prefix_bits
        )
        shards_dir = self._folder / "shards"
        paths = [
            (shards_dir / f"shard={row.shard}").path
            for row in self.directory.where(is_match).collect()
        ]
        candidates = (
            shards_dir.spark.read.schema(self._schema)
            .option("basePath", shards_dir.path)
            .parquet(*paths)
        )
        return candidates.where(col("doc_id") == doc_id)


def document_bytes() -> Column:
    """Return the row size counted toward the shard limit: the UTF-8 text length plus eight bytes for the id."""
    return octet_length(document_text()).cast("bigint") + _ID_BYTES


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = 16 << 20
) -> ShardedCorpus:
    """Write the documents to a new folder, as one Parquet file per shard of at most `max_bytes`.

    Rows with the same id and text share a shard if they fit, and are otherwise salted by row number. A single row
    over the limit is stored intact in its own shard, which the directory marks as oversized. Rows with a null id are
    sharded by their text, and a null text is treated as empty. All columns are stored, but an existing ``shard``
    column is overwritten. Empty input produces no shards. The folder is written atomically.
    """
    if max_bytes < 1:
        raise ValueError(f"max_bytes must be positive, not {max_bytes}")
    rows = documents.select(
        _row_hash().alias("hash"),
        document_bytes().alias("n_bytes"),
        struct("*").alias("row"),
    )
    sizes = checkpoint(rows.drop("row"))
    total_bytes = sizes.agg(zeroifnull(F.sum("n_bytes"))).first()[0]
    estimated_depth = min((total_bytes // max_bytes).bit_length() + 1, _ID_BITS)
    buckets = _split_oversized_buckets(sizes, max_bytes, estimated_depth)
    hot_keys = buckets.where(
        (col("n_bytes") > max_bytes) & (col("n_documents") > 1)
    ).select("hash", "n_documents")
    if not hot_keys.isEmpty():
        rows = _salt_duplicate_hashes(rows, hot_keys)
        buckets = _split_oversized_buckets(
            checkpoint(rows.drop("row")), max_bytes, estimated_depth
        )

    with_slot = rows.withColumn("slot", _bucket_at(lit(estimated_depth)))
    with_slot = join_lookup(
        with_slot,
        _directory_slots(buckets, estimated_depth),
        ["slot"],
        "inner",
        row_count="rows",
    )
    shard_id = get(
        F.filter(
            "buckets", lambda bucket: _bucket_at(bucket["depth"]) == bucket["shard"]
        ),
        0,
    )["shard"]
    sharded = with_slot.select(
        col("row").withField("shard", shard_id).alias("row")
    ).select("row.*")
    directory = buckets.select(
        "shard",
        "depth",
        substring(F.bin("shard"), 2, _HASH_BITS).alias("prefix"),
        "n_documents",
        "n_bytes",
        (col("n_bytes") > max_bytes).alias("oversized"),
    )
    with Folder(documents.sparkSession, path).appearing_whole() as staging_dir:
        sharded.repartition("shard").write.partitionBy("shard").parquet(
            (staging_dir / "shards").path
        )
        sharded.limit(0).write.parquet((staging_dir / "schema").path)
        directory.hint("rebalance").write.parquet((staging_dir / "directory").path)
    return ShardedCorpus(documents.sparkSession, path)


def _split_oversized_buckets(
    sizes: DataFrame, max_bytes: int, initial_depth: int
) -> DataFrame:
    """Return the leaf buckets. Each pass aggregates a range of depths; the next handles only buckets still too big."""
    leaf_buckets = []
    min_depth = 0
    max_depth = initial_depth
    while True:
        agg_exprs = [F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("hash")]
        prefix_stats = sizes.groupBy(_bucket_at(lit(max_depth))).agg(
            *agg_exprs,
            count("*").alias("n_documents"),
            F.max("hash").alias("last_hash"),
        )
        by_depth = prefix_stats.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        buckets = by_depth.groupBy(
            "depth", _bucket_at(col("depth")).alias("shard")
        ).agg(
            *agg_exprs,
            F.sum("n_documents").alias("n_documents"),
            F.max("last_hash").alias("last_hash"),
        )
        sibling_window = Window.partitionBy(shiftright("shard", 1))
        parent_needs_split = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
            F.min("hash").over(sibling_window) < F.max("last_hash").over(sibling_window)
        )
        needs_split = (col("n_bytes") > max_bytes) & (col("hash") < col("last_hash"))
        buckets = buckets.withColumns(
            {"arises": parent_needs_split | (col("depth") == 0), "splits": needs_split}
        )
        buckets = checkpoint(buckets.where("arises"))
        leaf_buckets.append(buckets.where("NOT splits"))

        oversized = buckets.where(col("splits") & (col("depth") == max_depth)).select(
            "shard", "n_documents"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaf_buckets)
        sharded = sizes.withColumn("shard", _bucket_at(lit(max_depth)))
        remaining = join_lookup(
            sharded, oversized, ["shard"], "inner", row_count="n_documents"
        )
        sizes = checkpoint(remaining.select("hash", "n_bytes"))
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)


def _salt_duplicate_hashes(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt each hash in `hot_keys` by replacing its text bits with a value derived from the row number."""
    joined = join_lookup(rows, hot_keys, ["hash"], row_count="n_documents")
    duplicates = joined.where("n_documents IS NOT NULL").withColumn(
        "content", xxhash64(col("row").cast("string"))
    )
    id_bits = shiftleft(shiftright("hash", _TEXT_BITS), _TEXT_BITS)
    salted_hash = id_bits + col("copy") * _COPY_STEP % (1 << _TEXT_BITS)
    salted = number_rows(duplicates, ["hash"], ["content"], "copy").withColumn(
        "hash", salted_hash
    )
    return (
        joined.where("n_documents IS NULL")
        .select(*rows.columns)
        .union(salted.select(*rows.columns))
    )


def _directory_slots(buckets: DataFrame, depth: int) -> DataFrame:
    """Index the directory by the first `depth` bits. A shallow bucket spans several slots; deep ones share a slot."""
    free_bits = greatest(depth - col("depth"), lit(0))
    first_slot = call_function(
        "shiftleft", _drop_bits("shard", col("depth") + free_bits - depth), free_bits
    )
    n_slots = call_function("shiftleft", lit(1).cast("bigint"), free_bits)
    slots = buckets.withColumn(
        "slot", explode(sequence(first_slot, first_slot + n_slots - 1))
    )
    return slots.groupBy("slot").agg(
        collect_list(struct("shard", "depth")).alias("buckets"),
        ceil(F.sum(col("n_documents") / n_slots)).alias("rows"),
    )


def _row_hash() -> Column:
    text_hash = xxhash64(document_text())
    key_hash = when(isnull("doc_id"), text_hash).otherwise(xxhash64(document_id()))
    return shiftleft(_id_hash(key_hash), _TEXT_BITS) + pmod(
        text_hash, lit(1 << _TEXT_BITS)
    )


def _id_hash(full_hash: Column) -> Column:
    return shiftrightunsigned(full_hash, 64 - _ID_BITS) + (1 << _ID_BITS)


def _bucket_at(depth: Column) -> Column:
    return _drop_bits("hash", _HASH_BITS - depth)


def _drop_bits(value: Column | str, n_bits: Column) -> Column:
    return call_function("shiftright", value, n_bits)
