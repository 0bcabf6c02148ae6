"""Write the token ids of a corpus as flat binary files that training code can memory-map.

A folder holds pairs of files with equal names.  ``part=0`` has the ids:
unsigned 16-bit integers (32-bit ones for vocabularies of more than 65,536
tokens), little-endian, with id 0 behind every document.  ``part=1`` has a record
of two signed 64-bit integers per document: its id, and the place of its first
token in the file.  Documents ascend by id within a file and from file to file,
so a file's base in the whole corpus is the sum of the sizes before it.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm.byte_bpe import PieceEncoder, byte_characters
from riskatlas.llm.text_arrays import column_bytes, text_groups
from riskatlas.sources.workspace import local_path, path_exists

#: Stands for a document without an id.
NO_ID = -2**63
INDEX_RECORD = np.dtype([("doc_id", "<i8"), ("start", "<i8")])
#: Both kinds of rows end with two zero bytes: the end of id 0, and the top of a place.
_ROW_END = "\0\0"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
_encoders: dict[int, "FileEncoder"] = {}


class FileEncoder(PieceEncoder):
    """Encodes texts with a byte-level BPE tokenizer of the ``tokenizers`` library.

    Special tokens that stand in a text are ordinary text.
    """

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        splitter = settings.get("pre_tokenizer") or {}
        if settings.get("normalizer") or splitter.get("type") != "ByteLevel" or \
                splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("only plain byte-level tokenizers can be used")
        # The tokenizer owns its model, so it is kept as well.
        self._tokenizer = Tokenizer.from_str(tokenizer_json.decode("utf-8"))
        self._model = self._tokenizer.model
        self._characters = byte_characters()
        self._forget()


def id_type(tokenizer_json: bytes) -> str:
    """The unsigned integers that hold all ids of a tokenizer."""
    settings = json.loads(tokenizer_json)
    ids = [*settings["model"]["vocab"].values(), *(t["id"] for t in settings.get("added_tokens", []))]
    return "<u2" if max(ids) < 2**16 else "<u4"


def _encoder_of(tokenizer: Broadcast) -> FileEncoder:
    key = hash(tokenizer.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = FileEncoder(tokenizer.value)
    return _encoders[key]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode whole texts and write them to a new ``folder`` in ascending order of ``doc_id``.

    Null and empty texts become documents of the end id alone.  Rows without an
    id come first; rows with equal ids are all written, ordered by a hash of
    their text.  An empty table gives a folder without documents.
    """
    with open(tokenizer_file, "rb") as source:
        content = source.read()
    width = id_type(content)
    tokenizer = docs.sparkSession.sparkContext.broadcast(content)
    # The last key tells copies apart, so that many of them can be split over files.
    keys = ["_id", "_hash", "_row"]
    rows = (docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("_id"),
                        F.xxhash64(text).alias("_hash"),
                        F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"))
            .repartitionByRange(*keys).sortWithinPartitions(*keys).select("_id", "_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place, done = _encoder_of(tokenizer), 0, 0
        for batch in batches:
            data, offsets = column_bytes(batch.column("_text"))
            names = batch.column("_id").to_numpy()
            for low, high in text_groups(offsets):
                ids, bounds = encoder.encode(data[offsets[low]:offsets[high]],
                                             offsets[low:high + 1] - offsets[low])
                sizes = np.diff(bounds) + 1
                index = np.empty(high - low, INDEX_RECORD)
                index["doc_id"] = names[low:high]
                index["start"] = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                raw, item = ids.astype(width).tobytes(), np.dtype(width).itemsize
                end = bytes(item - len(_ROW_END))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(done, done + high - low)),
                     pa.array([raw[a * item:b * item] + end for a, b in zip(bounds, bounds[1:])],
                              pa.binary()),
                     pa.array([r.tobytes()[:-len(_ROW_END)] for r in index], pa.binary())],
                    names=["place", "ids", "index"])
                done += high - low

    parts = F.posexplode(F.array("ids", "index")).alias("part", "value")
    (rows.mapInArrow(run, "place long, ids binary, index binary").select("place", parts)
     .sortWithinPartitions("part", "place").select("part", F.col("value").cast("string"))
     .write.partitionBy("part").option("lineSep", _ROW_END).option("compression", "none")
     .option("maxRecordsPerFile", 0).text(folder))


def _pair_name(path: str) -> str:
    return path.rsplit("/", 1)[1]


def _order(path: str) -> tuple[int, ...]:
    """Files ascend by task number, then by their number within the task."""
    return tuple(int(n) for n in re.match(r"part-(\d+)-.*[-.]c(\d+)", _pair_name(path)).groups())


def read_token_files(spark: SparkSession, folder: str, tokenizer_file: str) -> DataFrame:
    """Read token files back: one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32``, the checksum of all those ids as
    little-endian unsigned 32-bit integers.  Id files in a mounted folder are
    memory-mapped; from other stores Spark reads them whole.
    """
    if not path_exists(spark, f"{folder}/part=1"):
        return spark.createDataFrame([], _DOCUMENTS)
    with open(tokenizer_file, "rb") as source:
        width = id_type(source.read())
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
    item = np.dtype(width).itemsize
    # One row per file; the driver adds up their sizes.
    sizes = [tuple(r) for r in files.load(f"{folder}/part=0").select("path", "length").collect()]
    sizes.sort(key=lambda f: _order(f[0]))
    totals = np.cumsum([0] + [length // item for _, length in sizes]).tolist()
    places = {_pair_name(path): (path, base) for (path, _), base in zip(sizes, totals)}
    mounted = all(path.startswith("file:") for path, _ in sizes)

    def name(column: str):
        return F.element_at(F.split(column, "/"), -1).alias("name")

    index = files.load(f"{folder}/part=1").select(name("path"), F.col("content").alias("index"))
    if mounted:
        pairs = index.withColumn("ids", F.lit(None).cast("binary"))
    else:
        pairs = index.join(files.load(f"{folder}/part=0").select(
            name("path"), F.col("content").alias("ids")), "name")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                path, base = places[pair["name"]]
                ids = (np.memmap(local_path(path), width, "r") if pair["ids"] is None
                       else np.frombuffer(pair["ids"], width))
                records = np.frombuffer(pair["index"], INDEX_RECORD)
                starts = records["start"]
                ends = np.append(starts[1:], len(ids))
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(records["doc_id"], mask=records["doc_id"] == NO_ID),
                     pa.array(starts + base), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return pairs.select("name", "index", "ids").mapInArrow(run, _DOCUMENTS)
